-- uses: stay_options
SELECT DISTINCT ON (listing_id) listing_id, possible_stay_length AS longest_possible_stay
FROM stay_options
WHERE bookable
ORDER BY possible_stay_length DESC
