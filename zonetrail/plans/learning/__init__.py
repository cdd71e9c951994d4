"""Models trained on historical events. Later events are only joined as outcomes and are never used for training."""
