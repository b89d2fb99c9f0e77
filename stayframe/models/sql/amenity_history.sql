-- uses: staged_changelog, parsed_lists
WITH winners AS (
    SELECT DISTINCT ON (listing_id, change_ts::DATE)
        listing_id, change_ts::DATE AS valid_from, amenities AS raw_text
    FROM staged_changelog
    ORDER BY change_ts DESC, amenities
)
SELECT
    listing_id,
    items AS amenities,
    valid_from,
    (
        SELECT coalesce(min(later.valid_from) - 1, DATE '9999-12-31')
        FROM winners AS later
        WHERE later.listing_id = winners.listing_id
            AND (later.valid_from > winners.valid_from OR winners.valid_from IS NULL)
    ) AS valid_to
FROM winners
LEFT JOIN parsed_lists USING (raw_text)
