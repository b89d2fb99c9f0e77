-- uses: amenity_history
WITH held AS (
    SELECT DISTINCT listing_id, lower(unnest(amenities)) AS amenity, valid_from, valid_to
    FROM amenity_history
    WHERE valid_from IS NOT NULL
), gained AS (
    SELECT listing_id, amenity, valid_from AS since FROM held
    EXCEPT SELECT listing_id, amenity, valid_to + 1 FROM held
)
SELECT
    held.listing_id, held.amenity,
    since AS valid_from, max(valid_to) AS valid_to, count(*) AS versions
FROM held
ASOF JOIN gained
    ON gained.listing_id = held.listing_id
    AND gained.amenity = held.amenity
    AND held.valid_from >= since
GROUP BY ALL
