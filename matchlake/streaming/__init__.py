"""Structured Streaming jobs that keep bronze, silver and gold tables up to date.

Duplicates and corrections can arrive arbitrarily late, so the jobs use no watermarks and never drop late data.
"""
