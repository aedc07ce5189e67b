"""Data sources: input tables, delivered audit files, directory API pages and the directory service client."""
