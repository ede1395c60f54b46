"""Generic DataFrame operators with no basketball-specific logic.

Each operator assumes that keys may be heavily skewed, and documents how it avoids sending all rows
of a hot key to a single task.
"""
