"""Wide tables, summaries and extracts built from the typed tables."""
