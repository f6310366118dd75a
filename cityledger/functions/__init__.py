"""Column expressions shared by the analyses (time buckets, exact rounding, text)."""
