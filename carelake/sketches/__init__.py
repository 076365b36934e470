"""Approximate analytics with known error bounds, using compact, mergeable sketches."""
