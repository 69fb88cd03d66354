"""Structured Streaming jobs that incrementally update tables as files arrive and resume from checkpoints."""
