"""Shared column expressions for money, time, text and fuzzy-matching signatures."""
