"""Continuous versions of the decode, merge and publish steps (Structured Streaming)."""
