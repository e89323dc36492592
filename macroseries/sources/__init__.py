"""I/O for input tables, lake tables, JSON files and the remote source."""
