"""Jobs that process the data portal's raw JSON responses."""
