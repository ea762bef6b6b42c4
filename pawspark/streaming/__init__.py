"""Structured Streaming jobs that keep the shelter's outputs current."""
