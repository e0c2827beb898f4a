WITH bodies AS (
    SELECT * REPLACE (if(json_valid(payload), payload, '{}') AS payload) FROM raw_fx_responses
),
entries AS (
    SELECT *, payload ->> '$.date' AS day, payload ->> '$.rates.BRL' AS rate
    FROM bodies
    WHERE request_kind = 'day'
    UNION ALL
    SELECT *, payload ->> ('$.rates."' || day || '".BRL')
    FROM (
        SELECT *, unnest(json_keys(payload, '$.rates')) AS day
        FROM bodies
        WHERE request_kind = 'range'
    )
)
SELECT
    fetch_id, request_kind, requested_from, fetched_at,
    try_cast(day AS DATE) AS rate_date,
    try_cast(rate AS DECIMAL(12, 6)) AS brl_per_usd
FROM entries
WHERE rate_date IS NOT NULL AND brl_per_usd IS NOT NULL
