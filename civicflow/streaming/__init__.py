"""Structured Streaming jobs: continuous 311 import, status changes by event time, hourly intake."""
