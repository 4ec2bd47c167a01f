"""Batch operators: reports, keyed tables, event analytics, graphs, sketches and models."""
