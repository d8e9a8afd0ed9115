"""Predefined queries: functions that take a session and a data directory and return a DataFrame.

A plan never modifies its data directory. Plans that run a write job use a new warehouse under the
session's shared directory and return the job's output. ``sql/`` contains equivalent DuckDB
queries, which the tests use as independent reference implementations.
"""
