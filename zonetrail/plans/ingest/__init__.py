"""Cleaning and validation of incoming events and zone files."""
