"""Cleaning rules for raw tables, and auditing of the rows they reject."""
