"""Readers for PGN archive files, uploaded archives, line tables and the live feed."""
