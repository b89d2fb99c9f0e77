-- uses: staged_listings, staged_calendar, staged_changelog, amenity_history, daily_amenities
-- uses: listing_dimension, daily_fact, monthly_revenue_by_amenity, neighborhood_price_change
-- uses: longest_stay, check_relationships, check_accepted_values, check_span_overlap
WITH nulls AS (
    SELECT 'listings' AS relation, count(*) - count(COLUMNS(['host_id', 'neighborhood']))
    FROM listings
    UNION ALL BY NAME
    SELECT 'calendar' AS relation, count(*) - count(COLUMNS(['date'])) FROM calendar
    UNION ALL BY NAME
    SELECT 'amenities_changelog' AS relation, count(*) - count(COLUMNS(*)) FROM amenities_changelog
    UNION ALL BY NAME
    SELECT
        'staged_listings' AS relation,
        count(*) - count(COLUMNS(['listing_id', 'host_id', 'neighborhood', 'room_type']))
    FROM staged_listings
    UNION ALL BY NAME
    SELECT
        'staged_calendar' AS relation,
        count(*) - count(COLUMNS(['listing_id', 'date', 'is_available', 'price']))
    FROM staged_calendar
    UNION ALL BY NAME
    SELECT 'staged_changelog' AS relation, count(*) - count(COLUMNS(['listing_id', 'change_ts']))
    FROM staged_changelog
    UNION ALL BY NAME
    SELECT 'amenity_history' AS relation, count(*) - count(COLUMNS(* EXCLUDE amenities))
    FROM amenity_history
    UNION ALL BY NAME
    SELECT 'daily_amenities' AS relation, count(*) - count(COLUMNS(* EXCLUDE amenities))
    FROM daily_amenities
    UNION ALL BY NAME
    SELECT
        'listing_dimension' AS relation,
        count(*) - count(COLUMNS(['listing_id', 'neighborhood', 'room_type']))
    FROM listing_dimension
    UNION ALL BY NAME
    SELECT
        'daily_fact' AS relation,
        count(*) - count(COLUMNS(['listing_id', 'date', 'is_available', 'price']))
    FROM daily_fact
    UNION ALL BY NAME
    SELECT 'monthly_revenue_by_amenity' AS relation, count(*) - count(COLUMNS(['month', 'has_ac']))
    FROM monthly_revenue_by_amenity
    UNION ALL BY NAME
    SELECT 'neighborhood_price_change' AS relation, count(*) - count(COLUMNS(['neighborhood']))
    FROM neighborhood_price_change
    UNION ALL BY NAME
    SELECT 'longest_stay' AS relation, count(*) - count(COLUMNS(*)) FROM longest_stay
), row_keys (relation, row_key) AS (
    SELECT 'listings', id::VARCHAR FROM listings WHERE id IS NOT NULL
    UNION ALL SELECT 'staged_listings', listing_id::VARCHAR FROM staged_listings
    UNION ALL SELECT 'staged_calendar', (listing_id, date)::VARCHAR FROM staged_calendar
    UNION ALL SELECT 'amenity_history', (listing_id, valid_from)::VARCHAR FROM amenity_history
    UNION ALL SELECT 'daily_amenities', (listing_id, date)::VARCHAR FROM daily_amenities
    UNION ALL SELECT 'listing_dimension', listing_id::VARCHAR FROM listing_dimension
    UNION ALL SELECT 'daily_fact', (listing_id, date)::VARCHAR FROM daily_fact
    UNION ALL
    SELECT 'monthly_revenue_by_amenity', (month, has_ac)::VARCHAR FROM monthly_revenue_by_amenity
    UNION ALL SELECT 'neighborhood_price_change', neighborhood FROM neighborhood_price_change
    UNION ALL SELECT 'longest_stay', listing_id::VARCHAR FROM longest_stay
), repeated AS (
    SELECT relation FROM row_keys GROUP BY relation, row_key HAVING count(*) > 1
), counted (relation, kind, subject, failures) AS (
    SELECT relation, 'not_null', name, value FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE relation))
    UNION ALL
    SELECT
        relation, 'unique', 'key',
        (SELECT count(*) FROM repeated WHERE repeated.relation = nulls.relation)
    FROM nulls
    WHERE relation NOT IN ('calendar', 'amenities_changelog', 'staged_changelog')
    UNION ALL
    SELECT
        relation, 'relationships', 'listing_id',
        (SELECT sum(failing_rows) FROM check_relationships AS r WHERE r.relation = nulls.relation)
    FROM nulls
    WHERE relation IN ('staged_calendar', 'staged_changelog', 'daily_fact', 'longest_stay')
    UNION ALL
    SELECT
        unnest(['staged_listings', 'listing_dimension']), 'accepted_values', 'room_type', count(*)
    FROM check_accepted_values
    WHERE relation = 'listings'
    UNION ALL
    SELECT unnest(['staged_calendar', 'daily_fact']), 'accepted_values', 'is_available', 0
    UNION ALL
    SELECT 'staged_calendar', 'expression', 'price', count(*) FROM staged_calendar WHERE price < 0
    UNION ALL
    SELECT 'daily_fact', 'expression', 'price', count(*) FROM daily_fact WHERE price < 0
    UNION ALL
    SELECT 'amenity_history', 'no_overlap', 'key', count(*)
    FROM check_span_overlap
    WHERE span_set = 'history'
)
SELECT
    relation,
    kind,
    subject,
    if(kind = 'relationships' AND relation <> 'longest_stay', 'warn', 'error') AS severity,
    coalesce(failures, 0)::BIGINT AS failures,
    if(counted.failures > 0, severity, 'pass') AS status
FROM counted
