"""Restartable Structured Streaming jobs that incrementally update tables and models."""
