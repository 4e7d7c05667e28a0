"""Column expressions shared by the operators: rounding rules, validity checks,
UTC calendar helpers and distributed time-series building blocks."""
