-- uses: staged_calendar, parsed_prices
-- amounts: revenue_low, revenue, revenue_high
WITH choices AS (
    SELECT
        listing_id,
        date,
        list(DISTINCT if(reservation_id IS NULL, 0, coalesce(amount, 0))) AS earnings,
        count(DISTINCT reservation_id) AS reservations
    FROM calendar
    LEFT JOIN parsed_prices ON raw_text = price
    GROUP BY listing_id, date
)
SELECT
    date_trunc('month', night.date)::DATE AS month,
    count(*) FILTER (len(earnings) > 1) AS disputed_nights,
    count(*) FILTER (reservations > 1) AS double_booked_nights,
    count(*) FILTER (reservations > 0 AND reservation_id IS NULL) AS dropped_bookings,
    sum(list_min(earnings)) AS revenue_low,
    coalesce(sum(price) FILTER (reservation_id IS NOT NULL), 0) AS revenue,
    sum(list_max(earnings)) AS revenue_high
FROM staged_calendar AS night
JOIN choices
    ON choices.listing_id = night.listing_id AND choices.date IS NOT DISTINCT FROM night.date
GROUP BY 1
