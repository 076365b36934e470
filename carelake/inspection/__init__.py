"""Diagnostic jobs that run a single rule, check or metric on a folder of raw tables.

Use them to inspect the output of one step when a number in the nightly summary looks wrong.
"""
