"""pawspark: an animal shelter's data work as Spark jobs.

The package turns the shelter's catalog (pets), its adoption requests
(adoptions), its staff accounts (users) and the raw inputs that change them
(an ordered change feed, a photo-upload manifest and captured form bodies)
into DataFrame jobs: catalog search and reports, data-quality audits, feed
screening, set-based application of changes, snapshots and streaming.

Layout:

* ``pawspark.functions``  Column expressions (labels, parsing, keys).
* ``pawspark.sources``    Table scans and sinks: Parquet, JSON, JDBC,
  photo files, published snapshots.
* ``pawspark.operators``  DataFrame -> DataFrame operators.
* ``pawspark.streaming``  Structured Streaming jobs.
* ``pawspark.plans``      Named end-to-end jobs of ``(spark, root)`` where
  ``root`` is a folder holding one Parquet file per table.
"""

__version__ = "0.1.0"
