"""Structured Streaming jobs over the review and drop tables, with checkpointed state."""
