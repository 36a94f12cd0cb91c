"""Column expressions for names, addresses, numbers, dates, JSON payloads and CSV text."""
