-- uses: resource_groups
SELECT * FROM resource_groups
