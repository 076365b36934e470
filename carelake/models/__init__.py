"""Predictive models, trained only on historical data, saved, and evaluated out of time."""
