"""Column expressions: time parsing, calendar, amount and match features, JSON access."""
