-- uses: reservation_stays, staged_calendar
SELECT
    stay.listing_id, stay.reservation_id, check_in, nights, minimum_nights, maximum_nights,
    if(nights < minimum_nights, 'too_short', 'too_long') AS kind,
    check_out - check_in + 2 > (
        SELECT count(*)
        FROM staged_calendar AS near
        WHERE near.listing_id = stay.listing_id AND near.date BETWEEN check_in - 1 AND check_out
    ) AS maybe_incomplete
FROM reservation_stays AS stay
JOIN staged_calendar AS night ON night.listing_id = stay.listing_id AND night.date = check_in
WHERE nights < minimum_nights OR nights > maximum_nights
