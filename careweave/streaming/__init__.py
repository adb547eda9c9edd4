"""Incremental jobs on Structured Streaming: care-plan upserts and record maintenance."""
