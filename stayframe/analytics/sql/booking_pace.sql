-- uses: staged_calendar
-- amounts: revenue, revenue_change
WITH days AS (
    SELECT load_day, row_number() OVER (ORDER BY load_day) AS place
    FROM (SELECT DISTINCT loaded_at::DATE AS load_day FROM calendar_updates)
    UNION ALL SELECT NULL, 0
), versions AS (
    SELECT *, NULL::TIMESTAMP AS loaded_at FROM staged_calendar
    UNION ALL SELECT * FROM calendar_updates
), books AS (
    SELECT DISTINCT ON (place, listing_id, date)
        place, load_day, listing_id, date, reservation_id IS NOT NULL AS booked,
        coalesce(CASE WHEN reservation_id IS NOT NULL THEN price END, 0) AS earned
    FROM days JOIN versions ON loaded_at IS NULL OR loaded_at::DATE <= load_day
    WHERE listing_id IS NOT NULL AND date IS NOT NULL
    ORDER BY
        loaded_at DESC NULLS LAST, price DESC NULLS LAST,
        is_available, reservation_id, minimum_nights, maximum_nights
)
SELECT
    later.load_day,
    later.date,
    count(*) AS nights,
    count(*) FILTER (later.booked) AS booked_nights,
    sum(later.earned) AS revenue,
    sum(later.earned) - coalesce(sum(earlier.earned), 0) AS revenue_change,
    count(*) FILTER (later.booked AND earlier.booked IS NOT TRUE) AS gained_nights,
    count(*) FILTER (earlier.booked AND NOT later.booked) AS lost_nights
FROM books AS later
LEFT JOIN books AS earlier
    ON earlier.place = later.place - 1
    AND earlier.listing_id = later.listing_id AND earlier.date = later.date
WHERE later.place > 0
GROUP BY ALL
