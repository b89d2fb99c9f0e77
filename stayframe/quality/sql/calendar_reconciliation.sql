-- uses: staged_calendar
WITH counted AS (
    SELECT
        date_trunc('month', date)::DATE AS month,
        count(*) AS raw_rows,
        count(listing_id) AS listed,
        count(DISTINCT calendar) FILTER (listing_id IS NOT NULL) AS different
    FROM calendar
    GROUP BY 1
    UNION ALL BY NAME
    SELECT
        date_trunc('month', date)::DATE AS month,
        count(*) AS staged,
        count(date) FILTER (is_available IS NOT NULL AND price >= 0) AS good
    FROM staged_calendar
    GROUP BY 1
)
SELECT
    month, raw_rows, raw_rows - listed AS no_listing_rows, listed - different AS repeat_rows,
    different - staged AS outranked_rows, staged - good AS failing_rows, good AS good_rows
FROM (SELECT month, coalesce(max(COLUMNS(* EXCLUDE month)), 0) FROM counted GROUP BY month)
