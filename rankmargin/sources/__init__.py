"""Readers and writers for tables with declared schemas, text files and atomically committed directories."""
