"""Readers and writers for the warehouse's external sources."""
