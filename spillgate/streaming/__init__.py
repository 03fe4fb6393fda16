"""Structured Streaming: restartable applications and state tables for streaming jobs."""
