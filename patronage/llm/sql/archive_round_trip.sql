WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), judged AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER equal > 1 AS revisits, first(page_id) OVER equal AS original
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to
FROM judged
