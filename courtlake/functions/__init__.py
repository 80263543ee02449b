"""Column expressions: lenient casts, UTC dates, names and document ids."""
