"""Ticket cleaning: date parsing, spelling normalization, deduplication by summons number and row IDs."""
