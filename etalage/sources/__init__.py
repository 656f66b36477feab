"""I/O for input tables, stored tables, export files and live websites."""
