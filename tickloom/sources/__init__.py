"""Readers for the landed tables, and dataset writers that recover from interrupted jobs."""
