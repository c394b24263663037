"""Readers and writers for input tables, capture folders, exports and stored tables."""
