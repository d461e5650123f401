"""Evaluate generated SQL, its context and its results against gold answers."""
