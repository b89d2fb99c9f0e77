-- uses: daily_fact
WITH suitable AS (
    SELECT * EXCLUDE (amenities)
    FROM daily_fact
    WHERE is_available AND has_lockbox AND has_first_aid_kit
), check_outs AS (
    SELECT listing_id, date + 1 AS check_out FROM suitable
    EXCEPT SELECT listing_id, date FROM suitable
)
SELECT
    suitable.listing_id,
    date AS start_date,
    check_out - date AS remaining_nights,
    least(remaining_nights, maximum_nights) AS possible_stay_length,
    ifnull(minimum_nights, 1) AS minimum_nights,
    possible_stay_length >= ifnull(minimum_nights, 1) AS bookable
FROM suitable
ASOF JOIN check_outs ON check_outs.listing_id = suitable.listing_id AND date < check_out
