WITH RECURSIVE legs AS (
  FROM raw_cdrs WHERE answer_time IS NOT NULL AND user_extension IS NOT NULL
), links AS (
  SELECT DISTINCT a.user_extension AS one, b.user_extension AS other
  FROM legs a JOIN legs b USING (caller_name, to_id)
  WHERE caller_name NOT IN ('', 'Anonymous') AND a.user_extension <> b.user_extension
    AND (abs(date_diff('microsecond', a.start_time, b.end_time)) <= 5e6
      OR abs(date_diff('microsecond', b.start_time, a.end_time)) <= 5e6)
), reach AS (
  SELECT user_extension, user_extension AS reached FROM legs
  UNION
  SELECT user_extension, other FROM reach JOIN links ON one = reached
)
SELECT
  user_extension,
  min(reached) AS team,
  count(*) AS team_size,
  (SELECT count(*) FROM links WHERE one = user_extension) AS n_partners
FROM reach
GROUP BY user_extension
