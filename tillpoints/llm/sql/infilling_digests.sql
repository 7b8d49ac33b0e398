WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           list_transform([0, 8, 16, 24], lambda skipped:
               ('0x' || substr(sha256(concat('1:', doc_id)), skipped + 1, 8))::BIGINT) AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS first_cut,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS second_cut,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form,
           '<P>' || substr(body, 1, first_cut) AS prefix,
           '<M>' || substr(body, first_cut + 1, second_cut - first_cut) AS middle,
           '<S>' || substr(body, second_cut + 1) AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, first_cut) AS prefix_chars,
       if(form = 'plain', NULL, second_cut - first_cut) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                        WHEN 'spm' THEN suffix || prefix || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
