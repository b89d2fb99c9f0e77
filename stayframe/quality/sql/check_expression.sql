-- uses: staged_calendar
-- amounts: price
SELECT * FROM staged_calendar WHERE price < 0
