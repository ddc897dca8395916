"""Column functions: value text, device codes, ISO weeks and JSON fields."""
