-- uses: staged_calendar
-- amounts: price
WITH winners AS (
    SELECT DISTINCT ON (listing_id, date) *
    FROM calendar_updates
    WHERE listing_id IS NOT NULL AND date IS NOT NULL
    ORDER BY
        loaded_at DESC, price DESC NULLS LAST,
        available, reservation_id, minimum_nights, maximum_nights
)
SELECT *, NULL::TIMESTAMP AS loaded_at, 'kept' AS action
FROM staged_calendar ANTI JOIN winners USING (listing_id, date)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN staged_calendar USING (listing_id, date)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN staged_calendar USING (listing_id, date)
