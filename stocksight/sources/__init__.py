"""Readers for the raw tables and their landed payloads."""
