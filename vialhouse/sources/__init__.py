"""Storage I/O: input readers, warehouse tables, CSV files and scratch space."""
