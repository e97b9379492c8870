"""Column expressions: code matching, date arithmetic and distribution tails."""
