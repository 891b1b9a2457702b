"""Predefined queries over a folder of tables.

Every query is a function ``(spark, folder) -> DataFrame``. Queries that write models, archives or
reports also accept an ``output`` folder, and use scratch storage if it is omitted. Each module has
a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
