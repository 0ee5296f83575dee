"""Jobs that build and update stored tables. Each is idempotent and safe to interrupt."""
