"""Sketches, samples and models."""
