"""Readers for the input tables, the synthetic point generator and table sinks."""
