-- The raw record of each listing after all deliveries.
SELECT *
FROM (SELECT *, NULL::TIMESTAMP AS loaded_at FROM listings UNION ALL FROM listing_updates) AS record
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, record) = 1
