"""Geospatial plans for events and users: zones, places, last known positions and proximity."""
