"""Reading files, landing files, and reading and writing tables."""
