-- Distinct search terms (query, term or q) of known customers.
SELECT DISTINCT term FROM (
  SELECT CASE WHEN json_valid(metadata_json) THEN coalesce(
           json_extract_string(metadata_json, '$.query'),
           json_extract_string(metadata_json, '$.term'),
           json_extract_string(metadata_json, '$.q')) END AS term
  FROM event_log
  WHERE event_type = 'search' AND user_id IN (SELECT user_id FROM shoppers)
) WHERE term IS NOT NULL
