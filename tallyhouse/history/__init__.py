"""Change feeds, version histories and point-in-time reports built from the raw logs."""
