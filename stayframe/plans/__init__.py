"""Warehouse load strategies: full builds, incremental refreshes, merges and backfills."""
