"""streaming of presswork."""
