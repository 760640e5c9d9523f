"""DataFrame -> DataFrame operators keyed by series."""
