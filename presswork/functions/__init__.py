"""functions of presswork."""
