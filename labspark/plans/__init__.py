"""Jobs over a dataset root, and the SQL views of the tables."""
