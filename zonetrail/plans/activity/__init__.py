"""Event and user activity metrics by zone and time period."""
