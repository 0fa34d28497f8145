"""Jobs: operators wired over a folder of input tables.

Each public job takes ``(spark, folder)`` and returns a DataFrame; the folder
holds the input tables as ``<name>.parquet``. Jobs that keep state (the
tracker history, ingested files, quarantine) write it under the session's
``spark.checkpoint.dir``.
"""
