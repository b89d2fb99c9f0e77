"""Feed readers, table storage and catalog publishing."""
