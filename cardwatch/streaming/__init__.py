"""Structured Streaming queries, per-user state and helpers for bounded streaming runs."""
