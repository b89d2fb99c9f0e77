-- uses: placed_nights
-- amounts: revenue
SELECT
    CASE grouping(month, neighborhood, room_type)
        WHEN 0 THEN 'room_type' WHEN 1 THEN 'neighborhood' WHEN 3 THEN 'month' ELSE 'all'
    END AS level,
    month,
    neighborhood,
    room_type,
    count(*) AS nights,
    count(reservation_id) AS booked_nights,
    count(*) FILTER (reservation_id IS NULL AND NOT is_available) AS blocked_nights,
    booked_nights / nights AS occupancy,
    coalesce(sum(earned), 0) AS revenue,
    avg(earned) AS avg_booked_price
FROM placed_nights
GROUP BY ROLLUP (month, neighborhood, room_type)
HAVING nights > 0
