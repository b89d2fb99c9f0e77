-- uses: amenity_history, baselines
WITH steps AS (
    SELECT
        span.listing_id,
        span.valid_from AS change_date,
        [lower(item) FOR item IN coalesce(span.amenities, baseline)] AS newer,
        [lower(item) FOR item IN coalesce(eve.amenities, baseline)] AS older
    FROM amenity_history AS span
    LEFT JOIN baselines USING (listing_id)
    LEFT JOIN amenity_history AS eve
        ON eve.listing_id = span.listing_id
        AND span.valid_from - 1 BETWEEN eve.valid_from AND eve.valid_to
    WHERE span.valid_from IS NOT NULL
)
SELECT DISTINCT
    listing_id, change_date, amenity, if(list_contains(newer, amenity), 'added', 'removed') AS kind
FROM (SELECT *, unnest(list_concat(newer, older)) AS amenity FROM steps)
WHERE list_contains(newer, amenity) <> list_contains(older, amenity)
