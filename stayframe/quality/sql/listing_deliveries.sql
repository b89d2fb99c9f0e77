-- The records with an id in the extract and in the updates, without their load time.
SELECT 'listings' AS relation, * FROM listings WHERE id IS NOT NULL
UNION ALL
SELECT 'listing_updates', * EXCLUDE (loaded_at) FROM listing_updates WHERE id IS NOT NULL
