"""Pre-race features and outcome labels for race entries."""
