"""End-to-end jobs that combine operators and sources to read input tables and write outputs."""
