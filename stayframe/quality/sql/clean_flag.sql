-- uses: parsed_flags
SELECT available AS raw_text, flag AS is_available, count(*) AS row_count
FROM calendar
LEFT JOIN parsed_flags ON parsed_flags.raw_text = available
GROUP BY ALL
