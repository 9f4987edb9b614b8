"""eventlake: a Spark-native bronze/silver/gold pipeline for feeds of timestamped, geolocated events.

The package is organised by the kind of work each piece does:

* ``functions``  - Column -> Column expressions (time, numbers, JSON text, classes).
* ``sources``    - readers: JSON text, payload bodies, run-partitioned files, the remote feed.
* ``sinks``      - writers: run-partition replacement, append, CSV, archives.
* ``operators``  - DataFrame -> DataFrame steps (flatten, validate, revisions, geocoding, rollups).
* ``plans``      - end-to-end jobs of the three pipeline profiles and the serving layer.
* ``streaming``  - Structured Streaming variants of ingest, revision upsert, KPIs and archiving.
"""

__version__ = "0.1.0"
