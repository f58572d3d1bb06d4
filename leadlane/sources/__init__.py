"""Readers and writers: the only places where paths appear."""
