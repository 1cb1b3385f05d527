"""Closing odds, odds movement and market prediction accuracy."""
