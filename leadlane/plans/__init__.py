"""Whole jobs: a workspace that materialises each stage once, and the job entry points."""
