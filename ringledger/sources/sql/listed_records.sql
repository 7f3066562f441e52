-- Every array element of the responses that list records.
-- uses: unwrapped_responses
SELECT
  * EXCLUDE (root, content),
  unnest(range(json_array_length(content)::BIGINT))::INT AS pos,
  unnest(json_extract(content, '$[*]')) AS record
FROM unwrapped_responses
WHERE feed <> 'stats'
