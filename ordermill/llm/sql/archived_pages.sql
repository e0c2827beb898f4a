WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS digest_bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(digest_bits, 5 * n + 1, 5))::INT + 1]
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM response_id, response_id, NULL) AS refers_to
FROM payloads
