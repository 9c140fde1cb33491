"""Analyses of hospital stays: mortality, volume, length of stay and procedure cohorts."""
