-- uses: staged_calendar, amenity_history, baselines
SELECT night.listing_id, date, coalesce(span.amenities, baseline) AS amenities
FROM staged_calendar AS night
ASOF LEFT JOIN amenity_history AS span ON span.listing_id = night.listing_id AND date >= valid_from
LEFT JOIN baselines ON baselines.listing_id = night.listing_id
