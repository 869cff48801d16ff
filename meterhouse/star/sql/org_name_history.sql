-- uses: current_names
SELECT org_level, org_id, min(spelling) AS name, max(usage_date) AS last_seen
FROM sightings
GROUP BY org_level, org_id, sightings.name
