"""Structured Streaming versions of the batch jobs, plus live monitors."""
