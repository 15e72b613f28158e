"""Column expressions: rounding, names, calendar slots, geometry and labels."""
