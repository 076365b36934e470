"""Sinks for tables, exports and documents."""
