"""End-to-end jobs.  Every job takes ``(spark, tables_dir)`` - the folder that
holds the input tables as ``<name>.parquet`` - plus keyword parameters, and
returns a DataFrame.  Jobs that store results write under the session's
shared folder (``spark.checkpoint.dir``)."""
