"""Operators for preparing text corpora: near-duplicate joins, scans, tokenising, search and packing."""
