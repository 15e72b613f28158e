"""Jobs over a folder of input tables: each builds one result table."""
