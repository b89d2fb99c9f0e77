-- uses: night_amenities, monthly_revenue_by_amenity
-- amounts: total_revenue, monthly_total_revenue, pct_of_monthly_revenue
SELECT
    *,
    round((100 * total_revenue / nullif(monthly_total_revenue, 0))::DECIMAL(38, 10), 1)
        AS pct_of_monthly_revenue
FROM (
    SELECT
        date_trunc('month', date)::DATE AS month, amenity,
        count(*) AS booked_nights, sum(price) AS total_revenue
    FROM night_amenities
    WHERE reservation_id IS NOT NULL
    GROUP BY ALL
)
JOIN (SELECT DISTINCT month, monthly_total_revenue FROM monthly_revenue_by_amenity) USING (month)
