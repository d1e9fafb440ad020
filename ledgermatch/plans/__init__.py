"""Named jobs: each reads the tables under a data folder and returns one DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table per
name (``register_lines.parquet``, ``portal_lines.parquet`` and so on).
"""
