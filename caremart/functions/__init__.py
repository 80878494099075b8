"""Column-level functions: tolerant parsing, name tidying, dates and rounding."""
