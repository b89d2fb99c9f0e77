-- uses: parsed_lists
SELECT source, listing_id, change_at, items AS amenities
FROM (
    SELECT 'amenities_changelog' AS source, * FROM amenities_changelog
    UNION ALL SELECT 'listings', id, NULL, amenities FROM listings
) AS texts
LEFT JOIN parsed_lists ON raw_text = texts.amenities
