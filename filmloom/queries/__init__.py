"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. To choose the
output path, call the underlying job in ``filmloom.jobs`` or ``filmloom.streaming`` directly.
"""
