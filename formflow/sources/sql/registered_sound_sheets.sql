-- The sound sheets of registered files, with the layout variant of their energy.
SELECT s.*, r.* EXCLUDE (id), if(r.energy = 'Gas', 'Gas', 'other') AS energy_variant
FROM {{sound_sheets}} s
JOIN file_registry r ON r.id = s.file_id
