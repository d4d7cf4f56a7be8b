"""Queries, reports and maintenance over the stored catalog."""
