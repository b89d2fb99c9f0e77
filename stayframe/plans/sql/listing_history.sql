-- uses: parsed_prices
-- amounts: baseline_price
WITH daily AS (
    SELECT DISTINCT ON (id, loaded_at::DATE)
        id AS listing_id, neighborhood, amount AS baseline_price, loaded_at::DATE AS valid_from
    FROM (
        SELECT *, TIMESTAMP '2021-07-12' AS loaded_at FROM listings
        UNION ALL FROM listing_updates
    )
    LEFT JOIN parsed_prices ON raw_text = price
    WHERE id IS NOT NULL
    ORDER BY loaded_at DESC, neighborhood, amount
), changed AS (
    SELECT *
    FROM daily
    QUALIFY (neighborhood, baseline_price) IS DISTINCT FROM
        lag((neighborhood, baseline_price)) OVER (PARTITION BY listing_id ORDER BY valid_from)
)
SELECT
    *,
    lead(valid_from - 1, 1, DATE '9999-12-31') OVER (PARTITION BY listing_id ORDER BY valid_from)
        AS valid_to
FROM changed
