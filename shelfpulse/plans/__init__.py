"""Predefined reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``sql/`` implements the same reports in plain DuckDB SQL, and tests verify that the results match.
"""
