-- amounts: price
SELECT DISTINCT ON (listing_id, date)
    listing_id, date, available AS is_available, reservation_id, price,
    minimum_nights, maximum_nights
FROM calendar_updates
WHERE listing_id IS NOT NULL
ORDER BY price DESC NULLS LAST, available, reservation_id, minimum_nights, maximum_nights
