"""Predefined jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw inputs as ``<name>.parquet``. Jobs that write output also take a
``root`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql``
directory defines the expected results of most jobs in plain DuckDB SQL.
"""
