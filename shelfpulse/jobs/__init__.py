"""Batch jobs that write tables. Each is safe to rerun after an interrupted or successful run.

Jobs write to ``output_dir``, which defaults to a new directory in the shared workspace.
"""
