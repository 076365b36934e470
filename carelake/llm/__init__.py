"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. `queries` applies each operator to a folder of
tables. Operators read only the columns they need, so extra input columns never affect them or
cause name collisions. An empty input produces an empty result.
"""
