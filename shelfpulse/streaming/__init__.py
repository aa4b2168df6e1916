"""Structured Streaming jobs that process the sales report feed.

Results are independent of micro-batch boundaries, arrival order and duplicate deliveries.
A job restarted with the same output directory resumes from its checkpoint.
"""
