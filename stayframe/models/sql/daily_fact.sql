-- uses: staged_calendar, daily_amenities, staged_listings
-- amounts: price
SELECT
    date, listing_id, neighborhood, reservation_id,
    is_available, price, minimum_nights, maximum_nights, lists.amenities,
    list_contains(lowered, 'air conditioning') AS has_ac,
    list_contains(lowered, 'lockbox') AS has_lockbox,
    list_contains(lowered, 'first aid kit') AS has_first_aid_kit
FROM staged_calendar AS night
LEFT JOIN (
    SELECT *, [lower(item) FOR item IN amenities] AS lowered FROM daily_amenities
) AS lists USING (listing_id, date)
LEFT JOIN staged_listings USING (listing_id)
