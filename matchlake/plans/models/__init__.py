"""Models trained on match results and odds."""
