-- Each document's words, and its source's size and target when sources weigh 1, 2, 3 in turn and
-- what exceeds three times a source's size is shared out again.
WITH RECURSIVE sized AS (
  SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
  FROM documents
), sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
    (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
  FROM sized GROUP BY source
), shared AS (
  SELECT *, 0 AS step, weight * sum(source_size) OVER () / sum(weight) OVER () AS target
  FROM sources
  UNION ALL
  SELECT source, source_size, weight, step + 1,
    if(target >= 3 * source_size, 3 * source_size,
      target + weight * sum(greatest(target - 3 * source_size, 0)) OVER ()
        / sum(if(target < 3 * source_size, weight, 0)) OVER ())
  FROM shared
  QUALIFY bool_or(target > 3 * source_size) OVER ()
)
SELECT doc_id, size, source_size, target
FROM sized JOIN shared ON sized.source IS NOT DISTINCT FROM shared.source
WHERE step = (SELECT max(step) FROM shared)
