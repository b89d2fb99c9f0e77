-- uses: staged_listings
-- amounts: baseline_price
SELECT *
    EXCLUDE (host_verifications, bathrooms, amenities, first_review_date, last_review_date)
    RENAME (listing_price AS baseline_price)
FROM staged_listings
