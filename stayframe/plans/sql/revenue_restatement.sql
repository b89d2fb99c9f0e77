-- uses: monthly_revenue_by_amenity, updated_nights
-- amounts: revenue_before, revenue_after, revenue_change, pct_before, pct_after
WITH restated AS (
    SELECT
        date_trunc('month', date)::DATE AS month,
        list_contains([lower(item) FOR item IN latest_list], 'air conditioning') AS has_ac,
        sum(price) AS revenue
    FROM updated_nights
    WHERE reservation_id IS NOT NULL AND latest_list IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS pct FROM restated
)
SELECT
    month,
    has_ac,
    total_revenue AS revenue_before,
    revenue AS revenue_after,
    coalesce(revenue, 0) - coalesce(total_revenue, 0) AS revenue_change,
    pct_of_monthly_revenue AS pct_before,
    round(pct::DECIMAL(38, 10), 1) AS pct_after
FROM monthly_revenue_by_amenity
FULL JOIN shares USING (month, has_ac)
