-- uses: night_amenities, daily_fact
SELECT *, offering_listings / known_listings AS share
FROM (
    SELECT date AS month, neighborhood, amenity, count(*) AS offering_listings
    FROM night_amenities
    WHERE day(date) = 1
    GROUP BY ALL
)
JOIN (
    SELECT date AS month, neighborhood, count(amenities) AS known_listings
    FROM daily_fact
    GROUP BY ALL
) USING (month, neighborhood)
