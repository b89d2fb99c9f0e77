-- uses: daily_fact
-- amounts: total_price
WITH weeks AS (
    SELECT neighborhood, listing_id, date AS check_in, sum(price) OVER week AS total_price
    FROM daily_fact
    WHERE is_available AND has_lockbox AND has_first_aid_kit AND price > 0
    WINDOW week AS (
        PARTITION BY listing_id ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAY FOLLOWING
    )
    QUALIFY count(*) OVER week = 7
        AND 7 BETWEEN ifnull(minimum_nights, 7) AND ifnull(maximum_nights, 7)
), cheapest AS (
    SELECT DISTINCT ON (listing_id) * FROM weeks ORDER BY total_price, check_in
)
SELECT
    neighborhood,
    row_number() OVER (PARTITION BY neighborhood ORDER BY total_price, listing_id) AS place,
    listing_id,
    check_in,
    total_price
FROM cheapest
WHERE neighborhood IS NOT NULL
QUALIFY place <= 5
