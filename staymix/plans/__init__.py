"""Analyses and batch jobs.

Each module implements its logic as DataFrame transformations, followed by entry points that take
``(spark, data_dir, ...)``, read the input tables from a directory and write the job's outputs.
"""
