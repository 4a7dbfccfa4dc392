"""Predefined plans that run each job against a directory of recorded tables.

A plan is a function `(spark, data_dir) -> DataFrame`. It runs its job end to end in a new directory
under `spark.checkpoint.dir`, using directory-backed topics, and returns the job's output.

Where a plan's result can be expressed in plain SQL, a constant next to the plan holds the reference query,
in DuckDB's dialect and with the same table names. The tests compare each plan with its reference query.
"""
