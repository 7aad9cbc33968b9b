"""Batch vote counts over a completed ballot topic, and the candidate lookup used to enrich them."""
