"""Structured Streaming jobs that keep cleaned claims and skill profiles current."""
