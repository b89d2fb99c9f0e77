-- The neighborhood and parsed amenity list of each listing record.
-- uses: staged_listings, parsed_lists
SELECT listing_id, neighborhood, items AS baseline, item_set
FROM staged_listings
LEFT JOIN parsed_lists ON raw_text = amenities
