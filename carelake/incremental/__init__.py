"""Incremental updates to stored tables from change feeds, avoiding nightly full reloads."""
