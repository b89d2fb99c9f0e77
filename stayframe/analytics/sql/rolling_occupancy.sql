-- uses: placed_nights
-- amounts: revenue
SELECT
    listing_id,
    date,
    count(*) OVER recent AS nights,
    count(reservation_id) OVER recent AS booked_nights,
    booked_nights / nights AS occupancy,
    coalesce(sum(earned) OVER recent, 0) AS revenue
FROM placed_nights
WINDOW recent AS (PARTITION BY listing_id ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)
