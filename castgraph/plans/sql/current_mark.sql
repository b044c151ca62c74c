-- The latest valid yyyy-MM-dd mark, or the default.
SELECT coalesce(max(last_updated), '2000-01-01') AS mark FROM mark_state
WHERE regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(last_updated, '%Y-%m-%d') IS NOT NULL
