"""Column expressions for field parsing, money, timestamps and result formatting."""
