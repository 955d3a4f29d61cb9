"""Ready-made jobs over a folder of landed tables (``<folder>/<table>.parquet``).

Each job function takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that change stored tables do so in a fresh warehouse database under the
session's shared checkpoint folder and return the stored table read back.
"""
