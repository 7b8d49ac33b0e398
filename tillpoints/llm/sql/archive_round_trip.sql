SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Base 32 spells each five bits of the digest as one letter or digit.
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || five)::INTEGER + 1]
            FOR five IN regexp_extract_all(unhex(sha1(payload))::BIT::VARCHAR, '.{5}')
        ],
        ''
    ) AS payload_digest,
    if(page_id IS NOT DISTINCT FROM first_id, 'response', 'revisit') AS record_type,
    if(page_id IS NOT DISTINCT FROM first_id, NULL, first_id) AS refers_to
FROM (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
