"""File system utilities for storing and safely replacing job outputs."""
