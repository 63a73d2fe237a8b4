-- uses: loaded_events
SELECT f.*,
  if(w.event_id IS NULL, 'inserted', if(f IS DISTINCT FROM w, 'updated', 'unchanged')) AS outcome
FROM loaded_events f
LEFT JOIN web_events w ON w.event_id = f.event_id
UNION ALL
SELECT *, 'unchanged' FROM web_events ANTI JOIN loaded_events USING (event_id)
