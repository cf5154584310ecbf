-- The latest revision of each series value, unless that revision is null.
SELECT *
FROM series
QUALIFY seq = max(seq) OVER (PARTITION BY group_name, name, report_time) AND value IS NOT NULL
