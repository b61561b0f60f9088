"""The jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (see :mod:`adreach.sources.tables`).
Beside each job sits, where one exists, a SQL statement of what it computes,
written for DuckDB over the same tables; the test suite compares the two.
"""
