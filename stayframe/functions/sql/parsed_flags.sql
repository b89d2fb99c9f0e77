-- Every availability text in the calendar, with the truth value it stands for.
SELECT raw_text, meaning AS flag
FROM (SELECT DISTINCT available AS raw_text FROM calendar)
LEFT JOIN (
    VALUES ('t', true), ('true', true), ('1', true), ('f', false), ('false', false), ('0', false)
) AS spellings (spelling, meaning)
    ON spelling = lower(regexp_replace(raw_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
