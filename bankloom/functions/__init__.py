"""Column functions for dirty values. All are built-in expressions and work in batch and streaming."""
