"""Column functions: exact rounding, labels and JSON export."""
