"""Structured Streaming jobs over the nightly load stream."""
