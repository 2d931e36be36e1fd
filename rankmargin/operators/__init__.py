"""Operators that transform DataFrames and fit models."""
