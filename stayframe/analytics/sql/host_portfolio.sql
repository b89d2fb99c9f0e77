-- uses: placed_nights, staged_listings
-- amounts: revenue
WITH hosts AS (
    SELECT
        host_id,
        count(DISTINCT listing_id) AS listing_count,
        count(DISTINCT staged_listings.neighborhood) AS neighborhood_count,
        count(date) AS nights,
        count(reservation_id) AS booked_nights,
        coalesce(sum(earned), 0) AS revenue
    FROM staged_listings
    LEFT JOIN placed_nights USING (listing_id)
    WHERE host_id IS NOT NULL
    GROUP BY host_id
)
SELECT
    *,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    sum(revenue) OVER (ORDER BY revenue DESC) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM hosts
