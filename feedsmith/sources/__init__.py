"""Readers and writers at the edges: landing files, the message topic, the raw zone."""
