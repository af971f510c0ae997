"""Reading and writing tables: snapshots, the warehouse, the catalog, text exports and events."""
