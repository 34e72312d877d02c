"""Composed jobs: each reads the input tables from a folder and returns a DataFrame."""
