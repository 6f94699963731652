"""Input tables with their declared schemas, and storage helpers for job folders and tables."""
