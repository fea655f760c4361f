WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS digest FROM documents
), drawn AS (
    SELECT doc_id, text, regexp_extract_all(text, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(digest, i, 8))::BIGINT) AS h
    FROM texts
), cut AS (
    SELECT doc_id, text, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[1:low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:n], ''), '') AS suffix,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM cut
