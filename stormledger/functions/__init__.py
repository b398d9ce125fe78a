"""Column expressions: hazard labels, the risk score, payload parsing and exact arithmetic."""
