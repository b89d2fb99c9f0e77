-- uses: night_amenities
WITH suitable AS (
    SELECT listing_id, amenity, date, minimum_nights, maximum_nights
    FROM night_amenities
    WHERE is_available
), check_outs AS (
    SELECT listing_id, amenity, date + 1 AS check_out FROM suitable
    EXCEPT SELECT listing_id, amenity, date FROM suitable
)
SELECT
    night.listing_id,
    night.amenity,
    max(least(check_out - date, maximum_nights)) AS longest_possible_stay
FROM suitable AS night
ASOF JOIN check_outs
    ON check_outs.listing_id = night.listing_id
    AND check_outs.amenity = night.amenity
    AND date < check_out
WHERE least(check_out - date, maximum_nights) >= ifnull(minimum_nights, 1)
GROUP BY ALL
