"""Text analysis and search."""
