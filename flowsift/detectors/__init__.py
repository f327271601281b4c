"""Intrusion detectors and the training protocols used to compare them."""
