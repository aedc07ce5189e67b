"""Analyses implemented as DataFrame transformations. None of them modifies a table."""
