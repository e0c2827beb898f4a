SELECT DISTINCT ON (rate_date) * EXCLUDE (request_kind, fetch_id)
FROM rate_candidates
WHERE request_kind IN ('day', 'stored')
ORDER BY request_kind = 'stored', loaded_at DESC, fetch_id DESC
