"""Storage layer: the output schema, incrementally updated tables and shared scratch space."""
