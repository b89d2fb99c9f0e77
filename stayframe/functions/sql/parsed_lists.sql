-- Every amenity text in the feeds, with its items and with the same items as a lower-case set.
WITH texts AS (
    SELECT amenities FROM listings
    UNION SELECT amenities FROM listing_updates
    UNION SELECT amenities FROM amenities_changelog
    UNION SELECT amenities FROM amenity_updates
), decoded AS (
    SELECT
        amenities AS raw_text,
        CASE WHEN TRY(json_type(amenities)) = 'ARRAY' THEN amenities ->> '$[*]' END AS raw_items
    FROM texts
), trimmed AS (
    SELECT
        raw_text,
        [
            regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            FOR item IN raw_items
        ] AS bare
    FROM decoded
), cleaned AS (
    SELECT raw_text, [item FOR item IN bare IF length(item) > 0] AS items FROM trimmed
)
SELECT raw_text, items, list_sort(list_distinct([lower(item) FOR item IN items])) AS item_set
FROM cleaned
