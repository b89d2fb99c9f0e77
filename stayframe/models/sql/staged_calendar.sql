-- uses: parsed_prices, parsed_flags
-- amounts: price
SELECT DISTINCT ON (listing_id, date)
    listing_id, date, flag AS is_available, reservation_id, amount AS price,
    minimum_nights, maximum_nights
FROM calendar
LEFT JOIN parsed_prices ON parsed_prices.raw_text = calendar.price
LEFT JOIN parsed_flags ON parsed_flags.raw_text = calendar.available
WHERE listing_id IS NOT NULL
ORDER BY amount DESC NULLS LAST, flag, reservation_id, minimum_nights, maximum_nights
