-- uses: centre_calls
SELECT
  *,
  median(incoming::DOUBLE) OVER same_weekday AS usual,
  mad(incoming::DOUBLE) OVER same_weekday AS deviation,
  (incoming - usual) / greatest(deviation, 1) AS score
FROM (SELECT centre_id, call_date, count(*) AS incoming FROM centre_calls GROUP BY ALL)
WINDOW same_weekday AS (PARTITION BY centre_id, isodow(call_date))
QUALIFY count(*) OVER same_weekday >= 4 AND abs(score) > 5
