"""Data sources and sinks: input tables, CSV extracts, calendars, stored outputs and scratch storage."""
