-- Every price text in the feeds, with the amount it stands for.
WITH texts AS (
    SELECT price FROM calendar
    UNION SELECT price FROM listings
    UNION SELECT price FROM listing_updates
), stripped AS (
    SELECT
        price AS raw_text,
        regexp_replace(translate(price, '$,', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            AS bare
    FROM texts
)
SELECT
    raw_text,
    CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(bare AS DECIMAL(38, 9))
    END AS amount
FROM stripped
