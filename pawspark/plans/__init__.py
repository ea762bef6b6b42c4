"""Named jobs over a folder of tables: each is ``job(spark, root) -> DataFrame``.

``root`` holds one Parquet table per name (``pets.parquet``, ...).  Jobs
that write (exports, new table versions, streaming sinks) write under the
session's shared work folder and return what they wrote, read back.

Modules ending in ``_sql`` constants hold DuckDB SQL that states the same
result over views named after the tables; the tests compare both.
"""
