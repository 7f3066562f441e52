-- uses: logical_calls
SELECT
  call_date, count(*) AS kpi1_total_incoming, sum(is_abandoned::INT)::BIGINT AS kpi2_dropped_cdr
FROM logical_calls
GROUP BY ALL
