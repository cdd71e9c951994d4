"""Spark analytics over location-tagged social events: zones, travel, activity and friend recommendations."""

__version__ = "0.1.0"
