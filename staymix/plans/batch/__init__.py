"""Batch jobs that store, refresh and summarise stays per facility and year."""
