-- uses: parsed_prices
-- amounts: amount
SELECT source, raw_text, amount, count(*) AS row_count
FROM (
    SELECT 'calendar' AS source, price AS raw_text FROM calendar
    UNION ALL SELECT 'listings', price FROM listings
)
LEFT JOIN parsed_prices USING (raw_text)
GROUP BY ALL
