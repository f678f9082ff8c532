"""Column-level building blocks: tuple comparison, JSON arrays, running functions, sequences."""
