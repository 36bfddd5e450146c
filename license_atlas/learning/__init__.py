"""Models trained on labeled data as an alternative to hand-written rules."""
