"""Operators that prepare large text corpora for language-model training.

Every operator takes and returns DataFrames. Texts are always read whole; a null text is treated as
stated in each operator's docstring.
"""
