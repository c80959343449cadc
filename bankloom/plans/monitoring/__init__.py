"""Anti-money-laundering and fraud checks on the typed tables."""
