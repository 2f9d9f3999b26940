"""Column functions: prices, digits, capture times, hosts and HTML parsing."""
