-- uses: staged_listings, staged_calendar, staged_changelog
-- amounts: revenue
SELECT
    listing_id,
    count(*) - count(is_edit) AS nights,
    count(reservation_id) AS booked_nights,
    count(DISTINCT reservation_id) AS reservations,
    coalesce(sum(price) FILTER (reservation_id IS NOT NULL), 0) AS revenue,
    min(date) AS first_date,
    max(date) AS last_date,
    count(is_edit) AS change_events
FROM (
    FROM staged_calendar
    UNION ALL BY NAME SELECT listing_id, true AS is_edit FROM staged_changelog
)
ANTI JOIN staged_listings USING (listing_id)
GROUP BY listing_id
