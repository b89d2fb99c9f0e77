-- uses: calendar_upsert, staged_calendar
-- amounts: revenue_missed
SELECT
    listing_id,
    date,
    if(action = 'inserted', 'missing', 'stale') AS kind,
    (SELECT max(date) FROM staged_calendar) - date AS lookback_needed,
    coalesce(if(n.reservation_id IS NULL, 0, n.price), 0)
        - coalesce(if(o.reservation_id IS NULL, 0, o.price), 0) AS revenue_missed
FROM calendar_upsert AS n
LEFT JOIN staged_calendar AS o USING (listing_id, date)
WHERE date < (SELECT max(date) - 3 FROM staged_calendar)
    AND (
        action = 'inserted'
        OR (n.is_available, n.reservation_id, n.price, n.minimum_nights, n.maximum_nights)
            IS DISTINCT FROM
            (o.is_available, o.reservation_id, o.price, o.minimum_nights, o.maximum_nights)
    )
