"""I/O for input tables, the archive, the landing folder and the analytics service."""
