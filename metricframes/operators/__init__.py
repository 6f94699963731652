"""DataFrame transformations for each stage from raw observations to output lines."""
