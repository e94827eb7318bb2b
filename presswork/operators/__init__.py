"""operators of presswork."""
