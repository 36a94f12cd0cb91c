-- The layout cells that are not numbers.
SELECT staged_id, address, value_type, text_value AS raw_value, value_data, value_data IS NULL AS lost
FROM {{layout_slots}}
WHERE value_type IN ('string', 'boolean')
