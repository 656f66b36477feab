"""Extract values from stored HTML, the only step that Spark has no built-in function for."""
