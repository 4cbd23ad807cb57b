-- One SEARCHED edge per distinct search of a known customer that carries a term.
SELECT * FROM (
  SELECT DISTINCT event_id, user_id,
         CASE WHEN json_valid(metadata_json) THEN coalesce(
           json_extract_string(metadata_json, '$.query'),
           json_extract_string(metadata_json, '$.term'),
           json_extract_string(metadata_json, '$.q')) END AS term,
         created_at AS ts, session_id, device_id
  FROM event_log
  WHERE event_type = 'search' AND user_id IN (SELECT user_id FROM shoppers)
) WHERE term IS NOT NULL
