"""Operators that turn web pages and raw documents into training data for language models."""
