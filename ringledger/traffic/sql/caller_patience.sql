-- uses: centre_calls
WITH waits AS (
  SELECT
    *,
    date_diff('microsecond', start_time, coalesce(answer_time, end_time - to_seconds(duration)))
      AS waited
  FROM centre_calls
), instants AS (
  SELECT
    centre_id,
    waited,
    (sum(count(*)) OVER (PARTITION BY centre_id ORDER BY waited DESC))::BIGINT AS at_risk,
    count(*) FILTER (is_abandoned) AS lost
  FROM waits
  WHERE waited >= 0
  GROUP BY centre_id, waited
), curve AS (
  SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY centre_id ORDER BY waited) AS holding
  FROM instants
)
SELECT
  centre_id,
  greatest((waited + 9_999_999) // 10_000_000, 1) * 10 AS waited_seconds,
  max(at_risk) AS n_waiting,
  sum(lost)::BIGINT AS n_abandoned,
  min(holding) * 100 AS pct_holding
FROM curve
GROUP BY ALL
