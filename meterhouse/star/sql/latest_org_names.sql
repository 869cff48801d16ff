-- uses: current_names
SELECT org_level, org_id, spelling AS current_name, last_seen, name_count
FROM current_names
JOIN (
    SELECT org_level, org_id, count(DISTINCT name) AS name_count FROM sightings GROUP BY ALL
) USING (org_level, org_id)
