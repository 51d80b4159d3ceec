"""The analyses, one function per report, and ``*_job(spark, data_dir)``
entry points that read the tables stored as ``<data_dir>/<name>.parquet``."""
