-- Each symbol's fetched bars from its most trusted source.
-- uses: fetched_bars
SELECT *
FROM fetched_bars
QUALIFY source = arg_min(source, list_position(['VCI', 'KBS', 'VND'], source))
  OVER (PARTITION BY symbol)
