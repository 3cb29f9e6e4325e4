WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (SELECT doc_id, bytes, unnest(range(octet_length(bytes) - 199)) AS start FROM texts),
repeated AS (SELECT doc_id, start FROM places QUALIFY count(*) OVER (PARTITION BY bytes[start + 1:start + 200]) > 1),
gaps AS (
    SELECT doc_id, start, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS covered_to FROM repeated
),
cuts AS (
    SELECT doc_id,
           count(*) FILTER (covered_to IS NULL OR covered_to < start) AS n_spans,
           string_agg(hex(bytes[coalesce(covered_to, 0) + 1:start]), '' ORDER BY start)
               FILTER (coalesce(covered_to, 0) < start) AS head,
           max(start) + 200 AS tail_start
    FROM gaps JOIN texts USING (doc_id)
    GROUP BY doc_id
),
kept AS (
    SELECT *, unhex(coalesce(head, '')) || bytes[coalesce(tail_start, 0) + 1:] AS rest
    FROM texts LEFT JOIN cuts USING (doc_id)
)
SELECT doc_id, octet_length(bytes) AS n_bytes, octet_length(bytes) - octet_length(rest) AS n_removed,
       coalesce(n_spans, 0) AS n_spans, sha256(rest) AS kept_sha256
FROM kept
