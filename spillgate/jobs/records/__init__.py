"""Standalone jobs for individual flow steps: decoding, encoding and validation."""
