"""Column expressions and SQL function registration."""
