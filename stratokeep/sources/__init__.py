"""Readers that load stored tables and raw files as typed DataFrames."""
