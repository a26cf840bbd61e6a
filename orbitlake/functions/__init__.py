"""Column expressions: geodesy, epoch time and envelope encoding."""
