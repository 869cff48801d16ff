SELECT record_id, lower(rtrim(r.meter_subcategory, ' ')) AS meter_subcategory, usage_date, product,
       round(cost, 2)::VARCHAR AS cost_text, round(consumed_quantity, 3)::VARCHAR AS quantity_text,
       unit_of_measure, instance_id
FROM usage_records r
WHERE year(usage_date) = 2023
  AND lower(rtrim(r.meter_subcategory, ' '))
      IN ('bus:plus', 'hot objects', 'general line, licensed')
