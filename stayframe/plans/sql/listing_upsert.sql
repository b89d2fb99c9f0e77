-- uses: latest_records, parsed_prices
-- amounts: baseline_price
SELECT
    id AS listing_id, name AS listing_name, host_id, host_name, host_since AS host_since_ts,
    host_location, neighborhood, property_type, room_type, accommodates AS capacity_accommodated,
    bedrooms, beds, amount AS baseline_price, number_of_reviews AS review_count,
    review_scores_rating AS listing_ratings, loaded_at,
    CASE
        WHEN loaded_at IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM listings) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM latest_records
LEFT JOIN parsed_prices ON raw_text = price
