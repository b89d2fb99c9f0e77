-- uses: staged_calendar
WITH states AS (
    SELECT
        listing_id,
        date,
        CASE
            WHEN reservation_id IS NOT NULL THEN 'booked'
            WHEN is_available IS NULL THEN 'unknown'
            ELSE if(is_available, 'open', 'blocked')
        END AS state
    FROM staged_calendar
    WHERE date IS NOT NULL
)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night, state, count(*) AS nights
FROM (
    SELECT *, date - (row_number() OVER (ORDER BY listing_id, state, date))::INT AS run FROM states
)
GROUP BY listing_id, state, run
