"""Jobs that parse raw feeds into typed rows and merge them into the target tables."""
