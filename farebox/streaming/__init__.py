"""Structured Streaming jobs: landing files, staged trips and the marts as streams."""
