"""Sources: the input tables, raw yearly CSV files and GeoJSON boundary files."""
