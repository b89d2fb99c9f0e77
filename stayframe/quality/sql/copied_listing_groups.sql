-- uses: staged_calendar
WITH RECURSIVE used AS (
    SELECT DISTINCT listing_id, reservation_id FROM staged_calendar
), reach (listing_id, reached) AS (
    SELECT listing_id, listing_id FROM used
    UNION
    SELECT reach.listing_id, there.listing_id
    FROM reach
    JOIN used AS here ON here.listing_id = reached
    JOIN used AS there ON there.reservation_id = here.reservation_id
)
SELECT listing_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY listing_id
