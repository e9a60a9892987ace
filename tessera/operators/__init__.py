"""Reusable operators: relational helpers, partition layout, graph loops,
sampling and table merges."""
