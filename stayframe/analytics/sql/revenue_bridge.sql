-- uses: occupancy_rollup
WITH months AS (
    SELECT neighborhood, month, nights, booked_nights, revenue::VARCHAR::DOUBLE AS revenue
    FROM occupancy_rollup
    WHERE level = 'neighborhood' AND neighborhood IS NOT NULL
), earlier AS (
    SELECT * REPLACE (last_day(month) + 1 AS month) FROM months
), steps AS (
    SELECT
        neighborhood,
        month,
        coalesce(earlier.revenue, 0) AS revenue_before,
        CASE
            WHEN later.nights IS NULL THEN 0
            WHEN earlier.nights IS NULL THEN later.revenue
            ELSE earlier.revenue * later.nights / earlier.nights
        END AS at_old_occupancy,
        CASE
            WHEN later.nights IS NULL THEN 0
            WHEN coalesce(earlier.booked_nights, 0) = 0 THEN later.revenue
            ELSE earlier.revenue * later.booked_nights / earlier.booked_nights
        END AS at_old_rate,
        coalesce(later.revenue, 0) AS revenue
    FROM earlier FULL JOIN months AS later USING (neighborhood, month)
    WHERE month > (SELECT min(month) FROM months) AND month <= (SELECT max(month) FROM months)
)
SELECT
    neighborhood,
    month,
    revenue_before,
    at_old_occupancy - revenue_before AS supply_effect,
    at_old_rate - at_old_occupancy AS occupancy_effect,
    revenue - at_old_rate AS rate_effect,
    revenue
FROM steps
