"""Readers with declared schemas, ingestion of raw loads, and sinks."""
