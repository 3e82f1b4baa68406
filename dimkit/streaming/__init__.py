"""Structured Streaming jobs: extract loads as extracts land, and hourly usage counts."""
