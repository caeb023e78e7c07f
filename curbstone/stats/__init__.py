"""Correlation and association statistics for ticket columns."""
