"""Data quality audits of the exports, topic, pending writes and labels."""
