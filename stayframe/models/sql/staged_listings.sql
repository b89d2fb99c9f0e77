-- uses: parsed_prices
-- amounts: listing_price
SELECT * RENAME (
    id AS listing_id,
    name AS listing_name,
    host_since AS host_since_ts,
    accommodates AS capacity_accommodated,
    bathrooms_text AS bathrooms,
    price AS listing_price,
    number_of_reviews AS review_count,
    first_review AS first_review_date,
    last_review AS last_review_date,
    review_scores_rating AS listing_ratings
)
FROM (
    SELECT listings.* REPLACE (amount AS price)
    FROM listings
    LEFT JOIN parsed_prices ON raw_text = listings.price
    WHERE id IS NOT NULL
)
