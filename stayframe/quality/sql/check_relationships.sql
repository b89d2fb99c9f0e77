-- uses: staged_listings, staged_calendar, staged_changelog, daily_fact, longest_stay
SELECT *, count(*) AS failing_rows, if(relation = 'longest_stay', 'error', 'warn') AS severity
FROM (
    SELECT 'staged_calendar' AS relation, listing_id FROM staged_calendar
    UNION ALL SELECT 'staged_changelog', listing_id FROM staged_changelog
    UNION ALL SELECT 'daily_fact', listing_id FROM daily_fact
    UNION ALL SELECT 'longest_stay', listing_id FROM longest_stay
)
ANTI JOIN staged_listings USING (listing_id)
GROUP BY ALL
