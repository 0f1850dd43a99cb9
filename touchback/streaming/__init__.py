"""Structured Streaming loads of weekly payloads."""
