-- The dated staged nights with their month, what they earned and their listing's attributes.
-- uses: staged_calendar, staged_listings
SELECT
    staged_calendar.*,
    date_trunc('month', date)::DATE AS month,
    if(reservation_id IS NULL, NULL, price) AS earned,
    neighborhood,
    room_type
FROM staged_calendar
LEFT JOIN staged_listings USING (listing_id)
WHERE date IS NOT NULL
