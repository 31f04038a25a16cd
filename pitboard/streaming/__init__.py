"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, because results can arrive over a year late and must still be processed.
State is keyed by driver or race name, and each micro-batch rewrites only the affected keys.

Each row is joined to the archive once, on arrival, so add a race before its results arrive.
Append jobs see the archive as it was at startup; the others reopen it for every micro-batch.
"""
