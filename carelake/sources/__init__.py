"""Readers that load delivered source files into DataFrames."""
