-- uses: amenity_history, staged_changelog
WITH spans AS (
    SELECT 'history' AS span_set, listing_id, valid_from, valid_to
    FROM amenity_history
    WHERE valid_from IS NOT NULL
    UNION ALL
    SELECT
        'events', listing_id, change_ts::DATE,
        lead(change_ts::DATE - 1, 1, DATE '9999-12-31')
            OVER (PARTITION BY listing_id ORDER BY change_ts)
    FROM staged_changelog
    WHERE change_ts IS NOT NULL
    UNION ALL
    SELECT 'reservations', listing_id, min(date), max(date)
    FROM calendar
    WHERE listing_id IS NOT NULL AND reservation_id IS NOT NULL AND date IS NOT NULL
    GROUP BY listing_id, reservation_id
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY span_set, listing_id, valid_from, valid_to) AS place
    FROM spans
)
SELECT span.* EXCLUDE (place), earlier.valid_to AS prev_valid_to
FROM numbered AS span
LEFT JOIN numbered AS earlier
    ON earlier.place = span.place - 1
    AND earlier.span_set = span.span_set
    AND earlier.listing_id = span.listing_id
WHERE span.valid_from > span.valid_to OR span.valid_from <= earlier.valid_to
