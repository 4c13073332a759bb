"""Reusable DataFrame operators: projections, joins, set operations,
incremental appends, sinks, data-quality checks, graph and spatial search."""
