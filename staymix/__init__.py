"""Spark jobs for public health data: hospital discharges and prescription claims."""

__version__ = "0.1.0"
