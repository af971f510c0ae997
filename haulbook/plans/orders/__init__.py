"""Order intake, lifecycle transitions and lookups."""
