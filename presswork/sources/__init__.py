"""sources of presswork."""
