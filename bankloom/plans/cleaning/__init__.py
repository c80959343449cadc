"""Clean and deduplicate raw string tables into typed tables with one row per business key."""
