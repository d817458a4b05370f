"""Structured Streaming forms of the jobs, with checkpoints and sinks."""
