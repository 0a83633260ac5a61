"""End-to-end jobs.  Each takes ``(spark, data_dir)``, where ``data_dir``
holds the survey tables as Parquet, and returns a DataFrame."""
