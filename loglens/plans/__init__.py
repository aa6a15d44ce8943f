"""One function per job. Each takes ``(spark, data_dir)``, where ``data_dir`` holds
the input tables as ``<name>.parquet``, and returns the job's result DataFrame."""
