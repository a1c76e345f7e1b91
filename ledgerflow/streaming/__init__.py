"""Structured Streaming jobs that process new files in an input directory."""
