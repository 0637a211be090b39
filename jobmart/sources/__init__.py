"""Landing-area readers, bronze loads and layer-table storage."""
