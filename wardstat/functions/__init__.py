"""Scalar Column functions: calendar arithmetic, JSON access, text rendering."""
