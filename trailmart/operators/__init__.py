"""Reusable table operators: incremental loads, merges, dedup, keys, history and checks."""
