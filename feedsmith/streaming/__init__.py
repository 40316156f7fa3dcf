"""Structured Streaming jobs: continuous routing, curation, dedup and KPIs."""
