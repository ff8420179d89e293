"""Readers for the input tables and the text dictionaries."""
