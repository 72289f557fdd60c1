"""Stateful streaming transformations, with shared sinks and a query runner."""
