"""Keyed tables maintained incrementally by upserting each new batch."""
