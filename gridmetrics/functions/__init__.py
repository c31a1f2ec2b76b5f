"""Column expressions: keys, period text, calendar, exact rounding, fuel, accuracy and JSON values."""
