-- uses: placed_nights
-- amounts: revenue
SELECT
    neighborhood,
    month,
    row_number() OVER (market ORDER BY sum(earned) DESC, listing_id) AS place,
    listing_id,
    count(*) AS booked_nights,
    sum(earned) AS revenue,
    sum(earned) / nullif(sum(sum(earned)) OVER market, 0) AS revenue_share
FROM placed_nights
WHERE earned IS NOT NULL AND neighborhood IS NOT NULL
GROUP BY neighborhood, month, listing_id
WINDOW market AS (PARTITION BY neighborhood, month)
QUALIFY place <= 10
