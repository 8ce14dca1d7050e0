"""Structured Streaming jobs and the keyed upsert sink they write to."""
