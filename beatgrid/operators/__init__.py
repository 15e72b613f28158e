"""DataFrame -> DataFrame operators of the incident analytics."""
