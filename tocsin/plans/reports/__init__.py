"""Reports and trends over the stored incidents."""
