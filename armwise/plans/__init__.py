"""Whole jobs: each reads a folder of tables and composes operators."""
