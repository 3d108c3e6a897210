"""Read input tables and monthly source files, and write versioned results."""
