SELECT lower(rtrim(meter_category, ' ')) AS category_folded,
       lower(rtrim(meter_subcategory, ' ')) AS subcategory_folded,
       lower(rtrim(meter_name, ' ')) AS name_folded,
       upper(regexp_replace(
           md5(concat_ws(':', category_folded, subcategory_folded, name_folded)),
           '(..)(..)(..)(..)(..)(..)(..)(..)(.{4})', '\4\3\2\1-\6\5-\8\7-\9-')) AS meter_key,
       meter_category, meter_subcategory, meter_name
FROM usage_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY category_folded, subcategory_folded, name_folded
    ORDER BY meter_category, meter_subcategory, meter_name)
