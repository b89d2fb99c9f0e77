-- uses: parsed_prices
-- amounts: lowest_price, highest_price
SELECT
    listing_id, date, count(*) AS copies, count(DISTINCT calendar) AS variants,
    min(amount) AS lowest_price, max(amount) AS highest_price
FROM calendar
LEFT JOIN parsed_prices ON raw_text = price
GROUP BY listing_id, date
HAVING copies > 1
