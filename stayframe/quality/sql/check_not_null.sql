-- uses: staged_listings, staged_calendar
SELECT *, count(*) AS failing_rows
FROM (
    SELECT 'listings', 'host_id', id FROM listings WHERE host_id IS NULL
    UNION ALL
    SELECT 'listings', 'neighborhood', id FROM listings WHERE neighborhood IS NULL
    UNION ALL
    SELECT 'calendar', 'date', listing_id FROM calendar WHERE date IS NULL
    UNION ALL
    SELECT 'amenities_changelog', 'listing_id', listing_id
    FROM amenities_changelog WHERE listing_id IS NULL
    UNION ALL
    SELECT 'amenities_changelog', 'change_at', listing_id
    FROM amenities_changelog WHERE change_at IS NULL
    UNION ALL
    SELECT 'amenities_changelog', 'amenities', listing_id
    FROM amenities_changelog WHERE amenities IS NULL
    UNION ALL
    SELECT 'staged_listings', 'room_type', listing_id FROM staged_listings WHERE room_type IS NULL
    UNION ALL
    SELECT 'staged_calendar', 'is_available', listing_id
    FROM staged_calendar WHERE is_available IS NULL
    UNION ALL
    SELECT 'staged_calendar', 'price', listing_id FROM staged_calendar WHERE price IS NULL
) AS missing (relation, column_name, listing_id)
GROUP BY ALL
