"""Structured Streaming jobs that update tables incrementally as events and spend files arrive.

Late data is never dropped, so there is no watermark to evict state by. State is therefore stored
in time-partitioned warehouse tables rather than in executor memory.
"""
