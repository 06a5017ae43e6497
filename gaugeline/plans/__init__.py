"""Ready-to-run queries: each takes ``(spark, data_dir)``, reads tables from ``data_dir`` and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and return the written
data. Those that write additional artifacts take an ``output`` directory or a ``model_path``.
Each module has a companion ``<module>_sql`` with equivalent queries in DuckDB SQL.
"""
