-- uses: stored
SELECT date_trunc('month', usage_date)::DATE AS usage_month,
       count(*) FILTER (purged) AS records_deleted,
       coalesce(sum(tag_rows) FILTER (purged), 0)::BIGINT AS tags_deleted,
       count(*) FILTER (NOT purged) AS records_left,
       coalesce(sum(tag_rows) FILTER (NOT purged), 0)::BIGINT AS tags_left,
       coalesce(sum(cost) FILTER (NOT purged), 0) AS cost_left
FROM (SELECT *, usage_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-15' AS purged FROM stored)
GROUP BY ALL
