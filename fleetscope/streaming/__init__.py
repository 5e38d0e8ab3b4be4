"""Structured Streaming jobs: landing files and the unified monitor."""
