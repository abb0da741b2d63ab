"""Writers for the location log and the key-value serving store."""
