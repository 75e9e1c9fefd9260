"""Streaming versions of the sales reports."""
