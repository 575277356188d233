"""Structured Streaming jobs. Each resumes from its saved state after a restart and counts every row exactly once."""
