"""Composed jobs: refreshes, incremental refreshes and per-table query entry points."""
