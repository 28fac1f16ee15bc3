"""Column expressions for casts, exact monetary arithmetic, UTC dates, CSV parsing and sketches."""
