"""Column expressions and lookup constants shared by the jobs."""
