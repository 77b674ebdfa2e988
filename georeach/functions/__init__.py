"""Column expressions: IPv4 and CIDR arithmetic, text clean-up, distances."""
