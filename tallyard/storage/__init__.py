"""Storage layer: table writers, incrementally updated tables and shared scratch space."""
