-- uses: daily_fact
-- amounts: total_revenue, monthly_total_revenue, pct_of_monthly_revenue
WITH earning AS (
    SELECT date_trunc('month', date)::DATE AS month, has_ac, price
    FROM daily_fact
    WHERE has_ac IS NOT NULL AND reservation_id IS NOT NULL
)
SELECT
    *,
    round((100 * total_revenue / nullif(monthly_total_revenue, 0))::DECIMAL(38, 10), 1)
        AS pct_of_monthly_revenue
FROM (SELECT month, has_ac, sum(price) AS total_revenue FROM earning GROUP BY ALL)
JOIN (SELECT month, sum(price) AS monthly_total_revenue FROM earning GROUP BY ALL) USING (month)
