"""Structured Streaming jobs: live minute bars, forecasts, scored posts and signals."""
