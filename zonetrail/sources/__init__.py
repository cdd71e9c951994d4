"""Readers for raw events and zone lists, and the typed views of them that all jobs share."""
