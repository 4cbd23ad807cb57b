-- Distinct searches per user, search term ($.term) and UTC part of day.
WITH searches AS (
  SELECT DISTINCT event_id, user_id,
         CASE WHEN json_valid(metadata_json) THEN json_extract_string(metadata_json, '$.term') END AS search_term,
         CASE WHEN hour(timezone('UTC', created_at)) BETWEEN 6 AND 11 THEN 'Morning'
              WHEN hour(timezone('UTC', created_at)) BETWEEN 12 AND 17 THEN 'Evening'
              ELSE 'Night' END AS time_of_day
  FROM event_log
  WHERE event_type = 'search' AND user_id IS NOT NULL
)
SELECT user_id, search_term, time_of_day, count(DISTINCT event_id) AS search_count
FROM searches
GROUP BY user_id, search_term, time_of_day
