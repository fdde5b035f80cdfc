"""Structured Streaming parse and update over a landing folder."""
