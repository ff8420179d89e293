"""Composite jobs built from the operators, and one runnable job per query."""
