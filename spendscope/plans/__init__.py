"""Predefined queries over a directory of tables, using the standard periods and parameters.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that publish tables also take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module's
``*_sql`` counterpart contains the equivalent DuckDB SQL, used as a reference in tests.
"""
