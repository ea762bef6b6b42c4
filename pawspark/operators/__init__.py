"""DataFrame operators of the shelter's data work."""
