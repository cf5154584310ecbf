-- Each price load's verdict and its differences from the baseline schema.
-- uses: json_loads
WITH loads AS (
  SELECT seq, target,
    if(len([r FOR r IN records IF json_type(r) != 'OBJECT']) = 0, records, NULL) AS quotes,
    ['close', 'high', 'low', 'open', 'time', 'volume'] AS baseline
  FROM json_loads WHERE kind = 'quotes'
), fields AS (
  SELECT seq, field, field IN baseline AS declared, json_type(json_extract(quote, field)) AS kind,
    CASE field
      WHEN 'time'
        THEN TRY_CAST(regexp_extract(quote ->> field, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
      WHEN 'volume' THEN kind IN ('BIGINT', 'UBIGINT')
      ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    END AS fits
  FROM loads, unnest(quotes) q(quote), unnest(list_distinct(baseline || json_keys(quote))) f(field)
), differences AS (
  SELECT seq,
    string_agg(DISTINCT field, ',' ORDER BY field) FILTER (kind IS NULL) AS missing,
    string_agg(DISTINCT field, ',' ORDER BY field)
      FILTER (declared AND kind != 'NULL' AND NOT fits) AS mistyped,
    string_agg(DISTINCT field, ',' ORDER BY field) FILTER (NOT declared) AS extra
  FROM fields GROUP BY seq
)
SELECT seq, target AS symbol,
  CASE
    WHEN quotes IS NULL THEN 'unreadable'
    WHEN len(quotes) = 0 THEN 'empty'
    WHEN coalesce(missing, mistyped) IS NOT NULL THEN 'breaking'
    WHEN extra IS NOT NULL THEN 'warning'
    ELSE 'safe'
  END AS verdict,
  coalesce(len(quotes), 0) AS record_count, coalesce(missing, '') AS missing_columns,
  coalesce(mistyped, '') AS mistyped_columns, coalesce(extra, '') AS extra_columns
FROM loads LEFT JOIN differences USING (seq)
