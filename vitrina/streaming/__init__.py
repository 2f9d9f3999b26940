"""Structured Streaming versions of the loads, extraction and reports."""
