-- uses: amenity_history, parsed_lists
WITH winners AS (
    SELECT DISTINCT ON (listing_id, change_at::DATE)
        listing_id, change_at::DATE AS valid_from, amenities AS raw_text
    FROM (FROM amenities_changelog UNION ALL BY NAME FROM amenity_updates)
    WHERE listing_id IS NOT NULL
    ORDER BY change_at DESC, amenities
), merged AS (
    SELECT
        listing_id, items AS amenities, valid_from,
        lead(valid_from - 1, 1, DATE '9999-12-31')
            OVER (PARTITION BY listing_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM winners
    LEFT JOIN parsed_lists USING (raw_text)
)
SELECT
    merged.*,
    CASE
        WHEN earlier.listing_id IS NULL THEN 'inserted'
        WHEN earlier.amenities IS DISTINCT FROM merged.amenities THEN 'updated'
        WHEN earlier.valid_to <> merged.valid_to THEN 'updated'
        ELSE 'kept'
    END AS action
FROM merged
LEFT JOIN amenity_history AS earlier
    ON earlier.listing_id = merged.listing_id
    AND earlier.valid_from IS NOT DISTINCT FROM merged.valid_from
