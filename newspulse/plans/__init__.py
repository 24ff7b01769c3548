"""Composed jobs.

Each public job takes ``(spark, data_dir, **params)``, reads the tables it
needs from ``data_dir`` and returns a DataFrame.  Reference SQL for a job,
where its result can be stated in SQL, sits next to it as a module constant
(DuckDB dialect, over views named like the tables, default parameters).
"""
