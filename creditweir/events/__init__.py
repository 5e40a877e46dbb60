"""Event lifecycle: envelopes, delivery, validation, flattened versions and log entries."""
