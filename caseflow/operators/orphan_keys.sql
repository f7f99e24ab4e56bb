-- Stored fact ids that point to no member of their dimension.
WITH sr AS (SELECT DISTINCT * FROM stored_requests),
cells AS (
  SELECT unique_key, 'agency_id' AS column_name, 'agency' AS dimension, agency_id AS id FROM sr
  UNION ALL SELECT unique_key, 'complaint_type_id', 'complaint_type', complaint_type_id FROM sr
  UNION ALL SELECT unique_key, 'descriptor_id', 'descriptor', descriptor_id FROM sr
  UNION ALL SELECT unique_key, 'borough_id', 'borough', borough_id FROM sr
)
SELECT DISTINCT unique_key, column_name, id FROM cells c
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimension_members m WHERE m.dimension = c.dimension AND m.id = c.id)
