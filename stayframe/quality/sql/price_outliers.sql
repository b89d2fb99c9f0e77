-- uses: staged_calendar
-- amounts: price, median_price
WITH priced AS (
    SELECT listing_id, date, price FROM staged_calendar WHERE date IS NOT NULL AND price > 0
)
SELECT *, price / median_price AS ratio
FROM priced
JOIN (SELECT listing_id, median(price) AS median_price FROM priced GROUP BY ALL) USING (listing_id)
WHERE price > 5 * median_price OR 5 * price < median_price
