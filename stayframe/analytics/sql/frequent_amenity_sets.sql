-- uses: baselines
WITH RECURSIVE subsets (amenities, rest) AS (
    SELECT []::VARCHAR[], item_set FROM baselines WHERE item_set IS NOT NULL
    UNION ALL
    SELECT list_append(amenities, rest[place]) AS grown, rest[place + 1:]
    FROM (SELECT *, generate_subscripts(rest, 1) AS place FROM subsets WHERE len(amenities) < 4)
    QUALIFY 10 * count(*) OVER (PARTITION BY grown) >= (SELECT count(item_set) FROM baselines)
)
SELECT
    amenities,
    count(*) AS listing_count,
    count(*) / (SELECT count(item_set) FROM baselines) AS support
FROM subsets
WHERE len(amenities) > 0
GROUP BY amenities
