"""Customer account creation, updates, deletion and search."""
