"""Structured Streaming jobs that incrementally update tables as events and exports arrive.

Each job takes a streaming DataFrame and a location, stores its checkpoint under that location, and returns the
started query. Results are independent of micro-batch boundaries, and late events are never dropped.
"""
