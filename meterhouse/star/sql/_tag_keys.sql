-- uses: visible_tags
tag_code_units AS (
    SELECT name, value,
           flatten([
               CASE
                   WHEN unicode(c) < 65536 THEN [unicode(c)]
                   ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024]
               END
               FOR c IN regexp_extract_all(name || ':' || value, '(?s).')
           ]) AS units
    FROM (SELECT DISTINCT name, value FROM visible_tags)
),
tag_keys AS (
    SELECT name, value,
           upper(regexp_replace(
               md5(unhex(array_to_string(
                   [printf('%02x%02x', u % 256, u // 256) FOR u IN units], ''))),
               '(..)(..)(..)(..)(..)(..)(..)(..)(.{4})', '\4\3\2\1-\6\5-\8\7-\9-')) AS tag_key
    FROM tag_code_units
)
