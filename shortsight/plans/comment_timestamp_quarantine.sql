-- Raw comment rows whose published_at text is present but not an ISO timestamp.
SELECT platform, comment_id, published_at, updated_at
FROM social_comments
WHERE published_at IS NOT NULL
  AND (NOT regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
       OR TRY_CAST(substr(published_at, 1, 10) || ' ' ||
                   regexp_extract(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 1)
                   AS TIMESTAMP) IS NULL)
