"""Column functions: text similarity, HTML extraction, numeric helpers."""
