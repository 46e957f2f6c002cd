"""Column expressions: rounding, load and revenue formulas, time formats, zones."""
