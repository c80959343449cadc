"""Graph analysis of customer links and money flows between accounts."""
