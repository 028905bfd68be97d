"""Tables maintained by idempotent daily batch loads."""
