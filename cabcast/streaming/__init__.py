"""Structured Streaming versions of weather aggregation and feature preparation."""
