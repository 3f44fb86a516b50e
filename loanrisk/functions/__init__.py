"""Column expressions: status parsing, default rules, periods and value cleaning."""
