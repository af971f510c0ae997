"""Business jobs and reports, with one package per domain.

A report takes `Tables` and returns a DataFrame. A job takes a `Warehouse` and commits all its
writes atomically. In each package, `queries` holds predefined queries over a snapshot directory,
and `sql` holds the equivalent DuckDB SQL that the tests use as a reference.
"""
