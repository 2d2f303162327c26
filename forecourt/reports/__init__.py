"""Read-only sales reports. Nothing in this package modifies a stored table."""
