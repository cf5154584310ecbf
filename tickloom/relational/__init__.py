"""Generic, skew-safe DataFrame utilities for per-key row selection, ordering and joins."""
