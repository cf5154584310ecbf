"""Batch jobs that maintain datasets under a folder. Each is safe to rerun after an interruption."""
