"""Analyses of prescription claims: profiles, drug mixes and similarity between prescribers."""
