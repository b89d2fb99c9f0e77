-- uses: staged_listings
WITH spellings AS (
    SELECT
        neighborhood,
        count(*) AS listing_count,
        lower(regexp_replace(neighborhood, '[\s\v\x85\pZ]', '', 'g')) AS folded
    FROM staged_listings
    GROUP BY neighborhood
), usual AS (
    SELECT DISTINCT ON (folded)
        folded, neighborhood AS usual_spelling, listing_count AS usual_listing_count
    FROM spellings
    ORDER BY listing_count DESC, neighborhood
)
SELECT * EXCLUDE (folded)
FROM spellings
JOIN usual USING (folded)
WHERE neighborhood <> usual_spelling
