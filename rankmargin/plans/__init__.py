"""Partitioning, reduction and checkpoint patterns shared by several operators."""
