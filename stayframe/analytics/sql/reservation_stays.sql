-- uses: staged_calendar
-- amounts: revenue
SELECT
    listing_id,
    reservation_id,
    min(date) AS check_in,
    max(date) + 1 AS check_out,
    count(*) AS nights,
    count(*) - count(price) AS unpriced_nights,
    coalesce(sum(price), 0) AS revenue,
    nights = check_out - check_in AS unbroken
FROM staged_calendar
WHERE date IS NOT NULL AND reservation_id IS NOT NULL
GROUP BY listing_id, reservation_id
