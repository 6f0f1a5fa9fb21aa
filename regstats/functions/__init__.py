"""Column helpers: number and date rules, text cleanup, periods."""
