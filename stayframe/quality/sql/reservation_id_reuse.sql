-- uses: staged_calendar
-- amounts: revenue
SELECT
    reservation_id,
    count(DISTINCT listing_id) AS listing_count,
    min(listing_id) AS first_listing_id,
    count(*) AS nights,
    count(DISTINCT date) AS distinct_dates,
    coalesce(sum(price), 0) AS revenue
FROM staged_calendar
WHERE reservation_id IS NOT NULL
GROUP BY reservation_id
HAVING listing_count > 1
