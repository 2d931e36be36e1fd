"""Dot-product search, and the recommendation and nearest-neighbour operators built on it."""
