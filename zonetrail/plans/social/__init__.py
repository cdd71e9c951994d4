"""Social graph analytics: contacts, channel subscriptions and friend recommendations."""
