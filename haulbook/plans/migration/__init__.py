"""Table loads, migrations to a new store, and pre-cutover validation checks."""
