-- uses: staged_calendar, amenity_history, baselines
-- amounts: revenue
SELECT
    date_trunc('month', date)::DATE AS month,
    CASE
        WHEN span.amenities IS NOT NULL THEN 'change'
        WHEN baseline IS NOT NULL THEN if(span.listing_id IS NULL, 'baseline', 'fallback')
        ELSE 'unknown'
    END AS origin,
    count(*) AS nights,
    count(DISTINCT night.listing_id) AS listing_count,
    count(reservation_id) AS booked_nights,
    coalesce(sum(price) FILTER (reservation_id IS NOT NULL), 0) AS revenue
FROM staged_calendar AS night
ASOF LEFT JOIN amenity_history AS span ON span.listing_id = night.listing_id AND date >= valid_from
LEFT JOIN baselines ON baselines.listing_id = night.listing_id
WHERE date IS NOT NULL
GROUP BY ALL
