"""The streaming jobs, run over an archived topic."""
