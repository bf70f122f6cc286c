"""Declared schemas and readers for tables, change logs and the dimension feed."""
