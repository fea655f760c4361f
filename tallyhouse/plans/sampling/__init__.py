"""Deterministic sampling, experiment group assignment and masking of feed data."""
