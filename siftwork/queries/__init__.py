"""Predefined queries over a folder of Parquet tables, each a function that takes ``(spark, folder)``.

Queries that persist output write to a new folder under ``spark.checkpoint.dir``; to choose the output path, call the
job in ``siftwork.plans`` or ``siftwork.streaming`` directly. The ``*_sql`` modules define the equivalent queries in
DuckDB SQL, and the tests compare the results.
"""
