"""Ready-to-run queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``NAME.parquet``. Queries that write data also take an
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``. They read the
written data back and return it.
"""
