"""DataFrame transforms for cleaning, pagination and statistics, and the skew-resistant primitives they build on."""
