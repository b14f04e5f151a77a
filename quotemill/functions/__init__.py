"""Column expressions for text, numbers, timestamps, arrays, HTML and CSV."""
