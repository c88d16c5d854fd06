"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write data accept an
output path as a keyword argument; by default they write to scratch storage that lasts for the lifetime of the
application. ``models`` is always a model directory with the layout described in ``rationlens.models.store``.

A module's ``<module>_sql`` counterpart provides equivalent DuckDB SQL as a reference implementation for tests.
"""
