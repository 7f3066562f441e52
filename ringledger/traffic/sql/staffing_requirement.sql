-- Agents are added one at a time, from none, until the level is reached.
-- uses: centre_calls
WITH RECURSIVE handling AS (
  SELECT centre_id, sum(duration) / count(*) AS handle_seconds
  FROM centre_calls
  WHERE answer_time IS NOT NULL AND duration > 0
  GROUP BY ALL
), tries AS (
  SELECT
    centre_id,
    date_trunc('hour', start_time) AS hour_start,
    count(*) AS incoming,
    handle_seconds,
    incoming * handle_seconds / 3600 AS load_erlangs,
    0 AS agents,
    0::DOUBLE AS service_level,
    1::DOUBLE AS erlang_b
  FROM centre_calls JOIN handling USING (centre_id)
  GROUP BY centre_id, hour_start, handle_seconds
  UNION ALL
  SELECT
    centre_id, hour_start, incoming, handle_seconds, a, n,
    if(n > a, 1 - n * b / (n - a * (1 - b)) * exp((a - n) * 20 / handle_seconds), 0), b
  FROM (
    SELECT *, load_erlangs AS a, agents + 1 AS n, a * erlang_b / (n + a * erlang_b) AS b
    FROM tries
    WHERE service_level < 0.8)
)
SELECT * EXCLUDE (erlang_b) FROM tries WHERE service_level >= 0.8
