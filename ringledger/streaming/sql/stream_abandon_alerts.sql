-- uses: centre_calls
SELECT
  centre_id,
  time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(back) AS window_start,
  any_value(time_bucket(INTERVAL 15 MINUTE, start_time) + to_minutes(60 - back)) AS window_end,
  count(*) AS incoming,
  count(*) FILTER (is_abandoned) AS abandoned,
  abandoned * 100 / incoming AS pct_dropped
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM centre_calls)
GROUP BY centre_id, window_start
HAVING abandoned >= 3 AND abandoned * 10 >= incoming * 3
