WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           [('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')[('0b' || bits[first:first + 4])::INTEGER + 1] FOR first IN range(1, 160, 5)],
           ''
       ) AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
