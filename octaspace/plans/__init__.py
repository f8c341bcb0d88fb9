"""Table jobs: each takes ``(spark, tables_dir, **parameters)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that store results write new versions under ``storage_dir(spark)``.
"""
