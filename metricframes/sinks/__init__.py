"""Sinks that write points from the executors to a time-series store."""
