-- uses: staged_calendar
-- amounts: unbookable_value
WITH offered AS (
    FROM staged_calendar WHERE is_available AND date IS NOT NULL
), check_outs AS (
    SELECT listing_id, date + 1 AS check_out FROM offered
    EXCEPT SELECT listing_id, date FROM offered
), stays AS (
    SELECT offered.*, least(check_out - date, maximum_nights) AS longest
    FROM offered
    ASOF JOIN check_outs ON check_outs.listing_id = offered.listing_id AND date < check_out
), included AS (
    SELECT DISTINCT listing_id, date + unnest(range(longest))::INT AS date, true AS is_included
    FROM stays
    WHERE longest >= ifnull(minimum_nights, 1)
)
SELECT
    listing_id,
    date_trunc('month', date)::DATE AS month,
    count(*) AS open_nights,
    count(*) - count(is_included) AS unbookable_nights,
    coalesce(sum(price) FILTER (is_included IS NULL), 0) AS unbookable_value
FROM offered
LEFT JOIN included USING (listing_id, date)
GROUP BY ALL
