"""Structured Streaming jobs over hits. Each stores its checkpoints and state in one directory."""
