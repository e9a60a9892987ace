"""Reading tables and raw lines, and writing job outputs."""
