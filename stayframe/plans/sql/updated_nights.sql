-- The nights after all calendar updates, with each list that a job might put in force on them.
-- uses: calendar_upsert, amenity_history, amenity_history_merge, baselines, latest_records
-- uses: parsed_lists
SELECT
    night.*,
    baselines.neighborhood,
    latest_records.neighborhood AS latest_neighborhood,
    CASE WHEN date IS NOT NULL THEN coalesce(span.amenities, baseline) END AS extracted_list,
    CASE WHEN date IS NOT NULL THEN coalesce(merged.amenities, baseline) END AS edited_list,
    CASE WHEN date IS NOT NULL THEN coalesce(merged.amenities, items) END AS latest_list
FROM calendar_upsert AS night
LEFT JOIN baselines ON baselines.listing_id = night.listing_id
LEFT JOIN latest_records ON latest_records.id = night.listing_id
LEFT JOIN parsed_lists ON raw_text = latest_records.amenities
ASOF LEFT JOIN amenity_history AS span
    ON span.listing_id = night.listing_id AND date >= span.valid_from
ASOF LEFT JOIN amenity_history_merge AS merged
    ON merged.listing_id = night.listing_id AND date >= merged.valid_from
