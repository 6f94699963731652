"""Column expressions for time arithmetic, units, names, values and the line protocol."""
