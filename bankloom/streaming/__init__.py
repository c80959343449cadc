"""Structured Streaming jobs.

No job sets a watermark, so late data is never dropped and results do not depend on micro-batch
boundaries or restarts.
"""
