"""Structured Streaming implementations of the reports."""
