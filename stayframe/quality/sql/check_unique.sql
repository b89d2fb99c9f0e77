-- uses: listing_deliveries
SELECT relation, id AS listing_id, count(*) AS copies, count(DISTINCT record) AS variants
FROM listing_deliveries AS record
GROUP BY relation, id
HAVING copies > 1
