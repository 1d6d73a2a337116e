"""Structured Streaming jobs over the booking update stream."""
