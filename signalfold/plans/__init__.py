"""End-to-end jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a landing folder holding one Parquet file per raw or
dimension table (``<base_dir>/<name>.parquet``).
"""
