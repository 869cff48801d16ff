-- uses: csv_lines
SELECT field_name, coalesce(max(length(cell)), 0)::INTEGER AS max_length,
       count(cell) AS value_count, count(*) FILTER (cell = '') AS empty_count
FROM (SELECT unnest(names) AS field_name FROM expected)
LEFT JOIN (
    SELECT unnest(header) AS field_name, unnest(cells) AS cell FROM record_lines WHERE has_shape
) USING (field_name)
GROUP BY ALL
