"""Operators that filter, clean, validate and merge games."""
