"""Structured Streaming jobs over the payment and status-event tables."""
