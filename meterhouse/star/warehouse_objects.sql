-- The rules and views of the warehouse, over the views usage_records and usage_tags.
-- They mirror the DataFrame functions of this package, and the tests hold the two together.
-- HAVING count(*) > 0 keeps the optimiser from dropping a reduction that saves sorting every row.

CREATE OR REPLACE TEMPORARY FUNCTION folded(text STRING) RETURNS STRING
RETURN lower(rtrim(text));

CREATE OR REPLACE TEMPORARY FUNCTION digest_as_guid(digest STRING) RETURNS STRING
RETURN upper(regexp_replace(
    digest, '(..)(..)(..)(..)(..)(..)(..)(..)(.{4})(.{12})', '$4$3$2$1-$6$5-$8$7-$9-$10'));

CREATE OR REPLACE TEMPORARY FUNCTION resource_name(instance_id STRING) RETURNS STRING
RETURN substring_index(instance_id, '/', -1);

CREATE OR REPLACE TEMPORARY FUNCTION meter_key(category STRING, subcategory STRING, name STRING)
RETURNS STRING
RETURN digest_as_guid(md5(concat_ws(':', folded(category), folded(subcategory), folded(name))));

CREATE OR REPLACE TEMPORARY FUNCTION resource_group_key(
    department_id BIGINT, account_id BIGINT, subscription_guid STRING, resource_group STRING)
RETURNS STRING
RETURN digest_as_guid(md5(concat_ws(
    ':', department_id, account_id, upper(subscription_guid), folded(resource_group))));

CREATE OR REPLACE TEMPORARY FUNCTION tag_key(name STRING, value STRING) RETURNS STRING
RETURN digest_as_guid(md5(encode(concat_ws(':', folded(name), folded(value)), 'UTF-16LE')));

CREATE OR REPLACE TEMPORARY VIEW usage_facts AS
SELECT record_id,
       resource_group_key(department_id, account_id, subscription_guid, resource_group)
           AS resource_group_key,
       meter_key(meter_category, meter_subcategory, meter_name) AS meter_key,
       usage_date, usage_location, instance_id, product, cost, consumed_quantity, unit_of_measure
FROM usage_records;

CREATE OR REPLACE TEMPORARY VIEW record_tags AS
SELECT record_id, tag_key(tag_name, tag_value) AS tag_key, tag_name, tag_value
FROM usage_tags
WHERE tag_name NOT ILIKE 'hidden-%' AND tag_name NOT ILIKE 'link:%';

CREATE OR REPLACE TEMPORARY VIEW tags AS
SELECT name_folded, value_folded, tag_key(name_folded, value_folded) AS tag_key, spelling.*
FROM (
    SELECT folded(tag_name) AS name_folded, folded(tag_value) AS value_folded,
           min(struct(tag_name, tag_value)) AS spelling
    FROM (SELECT tag_name, tag_value FROM record_tags GROUP BY ALL HAVING count(*) > 0)
    GROUP BY 1, 2
);

CREATE OR REPLACE TEMPORARY VIEW meters AS
SELECT category_folded, subcategory_folded, name_folded,
       meter_key(category_folded, subcategory_folded, name_folded) AS meter_key, spelling.*
FROM (
    SELECT folded(meter_category) AS category_folded,
           folded(meter_subcategory) AS subcategory_folded,
           folded(meter_name) AS name_folded,
           min(struct(meter_category, meter_subcategory, meter_name)) AS spelling
    FROM (
        SELECT meter_category, meter_subcategory, meter_name
        FROM usage_records GROUP BY ALL HAVING count(*) > 0
    )
    GROUP BY 1, 2, 3
);

CREATE OR REPLACE TEMPORARY VIEW usage_dates AS
SELECT usage_date,
       year(usage_date) AS usage_year,
       format_string('M%02d', month(usage_date)) AS month_name,
       format_string('Q%d', quarter(usage_date)) AS quarter_name,
       format_string(
           'W%02d', ceil((dayofyear(usage_date) + dayofweek(trunc(usage_date, 'year')) - 1) / 7)
       ) AS week_name,
       concat_ws(' ', usage_year, quarter_name) AS year_quarter,
       concat_ws(' ', usage_year, month_name) AS year_month,
       concat_ws(' ', usage_year, week_name) AS year_week,
       weekday(usage_date) + 1 AS weekday_no
FROM (SELECT DISTINCT usage_date FROM usage_records);

CREATE OR REPLACE TEMPORARY VIEW locations AS
SELECT folded(usage_location) AS location_folded, min(usage_location) AS usage_location
FROM (SELECT usage_location FROM usage_records GROUP BY ALL HAVING count(*) > 0)
GROUP BY 1;

CREATE OR REPLACE TEMPORARY VIEW departments AS
SELECT department_id, min_by(spelling, struct(-unix_date(last_seen), name)) AS department_name
FROM (
    SELECT department_id, folded(department_name) AS name,
           min(department_name) AS spelling, max(last_seen) AS last_seen
    FROM (
        SELECT department_id, department_name, max(usage_date) AS last_seen
        FROM usage_records GROUP BY 1, 2
    )
    GROUP BY 1, 2
)
GROUP BY 1;

CREATE OR REPLACE TEMPORARY VIEW accounts AS
SELECT account_id, min_by(spelling, struct(-unix_date(last_seen), name)) AS account_name
FROM (
    SELECT account_id, folded(account_name) AS name,
           min(account_name) AS spelling, max(last_seen) AS last_seen
    FROM (
        SELECT account_id, account_name, max(usage_date) AS last_seen
        FROM usage_records GROUP BY 1, 2
    )
    GROUP BY 1, 2
)
GROUP BY 1;

CREATE OR REPLACE TEMPORARY VIEW subscriptions AS
SELECT subscription_guid,
       min_by(spelling, struct(-unix_date(last_seen), name)) AS subscription_name
FROM (
    SELECT subscription_guid, folded(subscription_name) AS name,
           min(subscription_name) AS spelling, max(last_seen) AS last_seen
    FROM (
        SELECT subscription_guid, subscription_name, max(usage_date) AS last_seen
        FROM usage_records GROUP BY 1, 2
    )
    GROUP BY 1, 2
)
GROUP BY 1;

CREATE OR REPLACE TEMPORARY VIEW resource_groups AS
SELECT department_id, account_id, subscription_guid, resource_group,
       resource_group_key(department_id, account_id, subscription_guid, resource_group)
           AS resource_group_key
FROM (
    SELECT department_id, account_id, subscription_guid, folded(resource_group) AS name,
           min(resource_group) AS resource_group
    FROM (
        SELECT department_id, account_id, subscription_guid, resource_group
        FROM usage_records GROUP BY ALL HAVING count(*) > 0
    )
    GROUP BY 1, 2, 3, 4
);

-- Joining on a shard as well splits the groups of a large subscription, account or department.
CREATE OR REPLACE TEMPORARY VIEW organisation AS
SELECT department_id, department_name, account_id, account_name,
       subscription_guid, subscription_name,
       concat(subscription_name, ' (', subscription_guid, ')') AS subscription_label,
       resource_group, resource_group_key
FROM (SELECT *, pmod(hash(resource_group_key), 32) AS shard FROM resource_groups)
JOIN (SELECT *, explode(sequence(0, 31)) AS shard FROM subscriptions)
    USING (subscription_guid, shard)
JOIN (SELECT *, explode(sequence(0, 31)) AS shard FROM accounts) USING (account_id, shard)
JOIN (SELECT *, explode(sequence(0, 31)) AS shard FROM departments) USING (department_id, shard);
