"""Jobs over a folder of tables."""
