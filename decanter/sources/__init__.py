"""Readers for the sales tables, the landing folder and its raw CSV lines."""
