-- uses: daily_fact
WITH switches AS (
    SELECT today.listing_id, today.date AS switch_date, today.has_ac
    FROM daily_fact AS today
    JOIN daily_fact AS eve ON eve.listing_id = today.listing_id AND eve.date = today.date - 1
    WHERE eve.has_ac <> today.has_ac
)
SELECT
    switches.*,
    count(*) FILTER (date < switch_date) AS nights_before,
    count(*) FILTER (date >= switch_date) AS nights_after,
    count(reservation_id) FILTER (date < switch_date) AS booked_before,
    count(reservation_id) FILTER (date >= switch_date) AS booked_after,
    avg(price) FILTER (date < switch_date) AS avg_price_before,
    avg(price) FILTER (date >= switch_date) AS avg_price_after
FROM switches
JOIN daily_fact USING (listing_id)
WHERE date BETWEEN switch_date - 28 AND switch_date + 27
GROUP BY ALL
