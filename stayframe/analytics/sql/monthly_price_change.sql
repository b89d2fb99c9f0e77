-- uses: placed_nights
-- amounts: avg_price_past, avg_price_recent, avg_price_increase, avg_pct_price_change
SELECT
    past.date AS past_date,
    neighborhood,
    count(*) AS total_listings,
    round(avg(past.price)::DECIMAL(38, 12), 9) AS avg_price_past,
    round(avg(recent.price)::DECIMAL(38, 12), 9) AS avg_price_recent,
    avg_price_recent - avg_price_past AS avg_price_increase,
    round((100 * avg_price_increase / nullif(avg_price_past, 0))::DECIMAL(38, 10), 1)
        AS avg_pct_price_change
FROM placed_nights AS past
JOIN placed_nights AS recent USING (listing_id, neighborhood)
WHERE past.date = past.month AND recent.date = last_day(past.date) + 1
GROUP BY past.date, neighborhood
