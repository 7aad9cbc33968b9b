"""Structured Streaming jobs.

Each module has ``start_*`` functions that take a topic, an output location and a ``TriggerConfig`` and return the
running query. They are followed by the named queries, which run the job over a recorded topic and return its output.

Votes count however late they arrive, so no job uses a watermark to drop rows or evict state. A job's state is
retained for one election.
"""
