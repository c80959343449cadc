"""Batch jobs for change data capture (CDC) events and the archived feed of change messages."""
