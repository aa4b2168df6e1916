"""Demand models, implemented as DataFrame transformations.

Spark aggregates the rows into sufficient statistics, and only those are passed to NumPy.
"""
