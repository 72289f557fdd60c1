"""Reusable column expressions, such as ride dates, grid cells and number parsing.

Building an expression takes many JVM calls. Columns are immutable and not tied to a session, so
large expressions used by most jobs are built once and cached.
"""
