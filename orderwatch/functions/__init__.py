"""Column expressions: export dates, promise tokens, sheet headers and numbers."""
