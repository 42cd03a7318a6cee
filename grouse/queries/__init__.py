"""Ready-to-run jobs: each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Optional keyword
arguments carry each job's parameters, with documented defaults.
"""
