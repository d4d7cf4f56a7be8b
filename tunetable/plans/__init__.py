"""The jobs, by subject.

In each package, `queries` holds the ready-made entry points, which take a session and a data folder. The other
modules hold the logic as functions of DataFrames, and `sql` states results once more in DuckDB's SQL for the tests.
"""
