"""End-to-end jobs and table-level views. Functions named ``*(spark, tables_dir)`` read the input
tables of a folder, run on Spark and return a DataFrame."""
