-- uses: listing_deliveries
SELECT relation, room_type, count(*) AS failing_rows
FROM listing_deliveries
WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
GROUP BY ALL
