-- The successful JSON replies with their records; these are null if the body holds no such array.
SELECT seq, kind, target,
  CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS records
FROM (
  SELECT *, json_extract(TRY_CAST(body AS JSON), if(kind = 'quotes', 'quotes', 'events')) AS found
  FROM replies
  WHERE kind IN ('quotes', 'calendar') AND status = 200
)
