SELECT * RENAME (change_at AS change_ts) FROM amenities_changelog WHERE listing_id IS NOT NULL
