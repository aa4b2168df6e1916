"""Retail demand analytics on PySpark.

Package layers, from lowest to highest:

- ``functions``: column expressions.
- ``sources``: table readers and writers.
- ``operators`` and ``models``: DataFrame transformations.
- ``plans``: predefined reports over a data directory.
- ``jobs`` and ``streaming``: restartable jobs that write tables.
"""

__version__ = "0.2.0"
