"""Structured Streaming jobs that update warehouse tables as flight files arrive.

Every job resumes from its checkpoint in the warehouse without losing or double-counting rows, and
results do not depend on file boundaries or arrival order. No job uses a watermark, because late
data must always be counted. State therefore holds daily or hourly aggregates rather than
individual flights, so it grows with the date range and not with data volume.
"""
