"""Structured Streaming jobs over raw events landing in arrival folders."""
