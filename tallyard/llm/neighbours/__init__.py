"""Approximate nearest neighbour search by inner product, using balanced posting lists."""
