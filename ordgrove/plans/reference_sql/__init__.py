"""Reference SQL for the jobs whose result a plain query can state.

Each constant is DuckDB SQL over the tables registered as views under their
own names.  Tests run both the Spark job and its reference on the same
tables and compare the results; the constants are not used by the jobs.
"""
