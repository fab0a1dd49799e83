"""Readers for the input file formats, and the table store that jobs publish to."""
