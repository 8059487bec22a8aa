"""Skew-safe DataFrame operators shared across jobs. None sends all rows of a hot key to a single task."""
