"""Readers and writers for tables, JSON Lines, settings files, reports and scratch storage."""
