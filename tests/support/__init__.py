"""Test support: synthetic tables, a pure-Python reference subscriber, and comparison helpers."""
