-- uses: placed_nights
-- amounts: price_past, price_recent, price_change
SELECT
    listing_id,
    neighborhood,
    CASE
        WHEN recent.date IS NULL THEN 'left'
        WHEN past.date IS NULL THEN 'entered'
        ELSE 'matched'
    END AS cohort,
    past.price AS price_past,
    recent.price AS price_recent,
    recent.price - past.price AS price_change
FROM (FROM placed_nights WHERE date = '2021-07-12') AS past
FULL JOIN (FROM placed_nights WHERE date = '2022-07-11') AS recent USING (listing_id, neighborhood)
WHERE neighborhood IS NOT NULL
