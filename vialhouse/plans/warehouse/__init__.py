"""Loading, merging, archiving and exporting the base tables."""
