-- Each article's publication time, read from its wording where the crawler could not.
SELECT seq, url,
  coalesce(publish_time, CASE
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
      THEN try_strptime(replace(t, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      THEN try_strptime(t || '+00', '%Y-%m-%d %H:%M:%S%z')
    WHEN regexp_full_match(t, '\w{3}, \d\d? \w{3} \d{4} \d\d:\d\d:\d\d (GMT|[+-]\d{4})')
      THEN try_strptime(replace(t[6:], 'GMT', '+0000'), '%d %b %Y %H:%M:%S %z')
    WHEN regexp_full_match(t, '\d\d/\d\d/\d{4} \d\d:\d\d GMT\+7')
      THEN try_strptime(t[:16] || '+07', '%d/%m/%Y %H:%M%z')
    WHEN regexp_full_match(t, '\d{10}') THEN to_timestamp(t::BIGINT)
    WHEN regexp_full_match(t, '\d{13}') THEN make_timestamptz(t::BIGINT * 1000)
    WHEN regexp_full_match(t, '\d{1,4} (phút|giờ|ngày) trước')
      THEN fetched_at - to_minutes(split_part(t, ' ', 1)::INT
        * CASE split_part(t, ' ', 2) WHEN 'phút' THEN 1 WHEN 'giờ' THEN 60 ELSE 1440 END)
  END) AS published,
  strftime(make_timestamp(epoch_us(published)) + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS local_time
FROM (SELECT *, trim(publish_text, ' ') AS t FROM articles)
