"""Predefined jobs.

Each job takes a SparkSession and the warehouse location, and returns a DataFrame. Dates, stores and
business rules are keyword arguments. Jobs that write data take a ``folder``, which defaults to
a scratch directory that exists for the lifetime of the application.

Each module has a companion ``*_sql`` module with reference implementations in DuckDB SQL. These
are written for clarity rather than speed, and the tests validate job output against them.
"""
