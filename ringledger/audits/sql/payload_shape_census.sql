-- uses: listed_records
WITH records AS (
  SELECT target_date, record, count(*) OVER (PARTITION BY target_date) AS on_date
  FROM listed_records
  WHERE feed = 'cdrs' AND json_type(record) = 'OBJECT'
), members AS (
  SELECT target_date, on_date, unnest(json_keys(record)) AS member,
    unnest(json_type(record, '$.*')) AS kind
  FROM records
), counts AS (
  SELECT
    target_date,
    member,
    CASE
      WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
      WHEN kind = 'VARCHAR' THEN 'string'
      ELSE lower(kind) END AS json_type,
    count(*) AS n_records,
    count(*) * 100 / any_value(on_date) AS pct_records
  FROM members
  GROUP BY ALL
)
SELECT *, min(target_date) OVER (PARTITION BY member, json_type) AS first_seen FROM counts
