"""Readers, writers and table registration for the package's datasets."""
