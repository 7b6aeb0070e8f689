"""Structured Streaming jobs that keep batch tables current as files land."""
