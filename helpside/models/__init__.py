"""Models trained on the matchup data."""
