"""plans of presswork."""
