-- uses: staged_calendar, staged_listings
-- amounts: avg_price_past, avg_price_recent, avg_price_increase, avg_pct_price_change
SELECT
    neighborhood,
    count(*) AS total_listings,
    round(avg(past.price)::DECIMAL(38, 12), 9) AS avg_price_past,
    round(avg(recent.price)::DECIMAL(38, 12), 9) AS avg_price_recent,
    avg_price_recent - avg_price_past AS avg_price_increase,
    round((100 * avg_price_increase / nullif(avg_price_past, 0))::DECIMAL(38, 10), 1)
        AS avg_pct_price_change
FROM staged_listings
JOIN staged_calendar AS past USING (listing_id)
JOIN staged_calendar AS recent USING (listing_id)
WHERE past.date = '2021-07-12' AND recent.date = '2022-07-11' AND neighborhood IS NOT NULL
GROUP BY neighborhood
