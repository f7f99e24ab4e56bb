"""Column expressions: key casts, date parsing and normalisation, coordinates, calendar, rounding."""
