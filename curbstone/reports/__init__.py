"""Ticket reports. Unless noted otherwise, each takes prepared tickets and returns a lazy DataFrame."""
