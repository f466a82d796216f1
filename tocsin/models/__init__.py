"""Models that are trained on the store and score its incidents."""
