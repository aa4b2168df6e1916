"""DataFrame-to-DataFrame transformations.

All operators follow three rules. Rows with a null grouping key are excluded unless documented
otherwise. Null values are ignored. No task holds a group whose size grows with the table:
groups are pre-aggregated, bounded by the date range, or checked for skew and split.
"""
