"""Batch jobs.

Every job takes a Spark session and a ``source`` (a directory of tables, or ``Paths`` to files) and returns a
DataFrame. Jobs that write data also take an ``output`` directory and return the written data. If ``output`` is
omitted, the data is stored under ``spark.checkpoint.dir`` for the lifetime of the application.

Each job's ``.sql`` file is a simple DuckDB reference implementation that the tests compare the job against.
"""
