"""Individual steps of the loading, cleaning and feed jobs, each run in isolation to show its effect on a table."""
