"""Models trained on staged evaluations."""
