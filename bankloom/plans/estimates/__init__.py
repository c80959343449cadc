"""Approximate statistics computed with mergeable sketches, in a single pass and with bounded memory per group."""
