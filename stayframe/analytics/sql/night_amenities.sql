-- One row per fact night and amenity in force on it.
-- uses: daily_fact
SELECT * EXCLUDE (amenities), unnest(list_distinct([lower(item) FOR item IN amenities])) AS amenity
FROM daily_fact
