"""Structured Streaming jobs built from the batch operators.

Sinks are idempotent per micro-batch (a replayed batch id rewrites the same
output or is recognised as done), and every query keeps its position in a
checkpoint folder, so a stop and restart neither loses nor repeats data.
"""
