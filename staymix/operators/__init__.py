"""Generic DataFrame operations with no health-data-specific logic."""
