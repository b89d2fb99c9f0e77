WITH missing AS (
    SELECT listing_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM calendar
    WHERE listing_id IS NOT NULL
    GROUP BY listing_id
    EXCEPT SELECT listing_id, date FROM calendar
)
SELECT listing_id, min(date) AS gap_from, max(date) AS gap_to, count(*) AS missing_nights
FROM (SELECT *, date - (row_number() OVER (ORDER BY listing_id, date))::INT AS gap FROM missing)
GROUP BY listing_id, gap
