"""Readers and writers for input tables, portal pages, CSV files and versioned output directories."""
