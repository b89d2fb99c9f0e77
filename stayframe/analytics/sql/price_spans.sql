-- uses: staged_calendar
-- amounts: price, previous_price
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (ORDER BY listing_id, price, minimum_nights, maximum_nights, date)
            AS place
    FROM staged_calendar
    WHERE date IS NOT NULL
)
SELECT
    listing_id, min(date) AS valid_from, max(date) AS valid_to,
    price, minimum_nights, maximum_nights,
    lag(price) OVER (PARTITION BY listing_id ORDER BY min(date)) AS previous_price
FROM numbered
GROUP BY listing_id, price, minimum_nights, maximum_nights, date - place::INT
