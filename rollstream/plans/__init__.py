"""Named jobs built from the operators.

Every job is a function ``job(spark, folder)`` that reads the input tables from
``folder`` (``messages.parquet``, ``cube_versions.parquet``, ...) and returns
a DataFrame; jobs that write tables put them under ``spark.checkpoint.dir``.
"""
