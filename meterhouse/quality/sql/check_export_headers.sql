-- uses: csv_lines
WITH files AS (
    SELECT file_id, export_id, count(*) FILTER (line_no > 2 AND body <> '') AS record_lines,
           coalesce(any_value(cells) FILTER (line_no = 2), []) AS header
    FROM split_lines
    GROUP BY ALL
),
compared AS (SELECT *, (SELECT names FROM expected) AS names FROM files)
SELECT file_id, export_id, len(header)::INTEGER AS column_count,
       array_to_string(list_sort([n FOR n IN names IF n NOT IN header]), ',') AS missing_fields,
       array_to_string(list_sort(list_distinct([n FOR n IN header IF n NOT IN names])), ',')
           AS extra_fields,
       missing_fields = '' AS loadable, record_lines
FROM compared
