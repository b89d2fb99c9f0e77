-- uses: staged_changelog, parsed_lists
SELECT
    listing_id,
    change_ts,
    count(*) AS tied_events,
    count(DISTINCT [item_set]) AS variants,
    count(DISTINCT [list_contains(item_set, 'air conditioning')]) > 1 AS ac_differs
FROM (
    FROM staged_changelog
    QUALIFY change_ts = max(change_ts) OVER (PARTITION BY listing_id, change_ts::DATE)
)
LEFT JOIN parsed_lists ON raw_text = amenities
GROUP BY listing_id, change_ts
HAVING variants > 1
