"""Predefined queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

They run the library's operators and jobs with default settings. Each query ``name`` has a matching
``NAME_SQL``, an equivalent DuckDB statement that the tests use as a reference. Jobs run from here write
to scratch folders; call ``ledgerscan.jobs`` directly to keep their output.
"""
