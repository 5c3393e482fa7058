-- Latest time of each contract status per document.
WITH c AS (
    SELECT quote_id, doc_id, modified_ts, CASE WHEN modification LIKE '%Associated%' THEN 'Creation' ELSE regexp_extract(modification, '([^ ]*)$', 1) END AS status FROM contract_log
    WHERE quote_id IS NOT NULL AND doc_id IS NOT NULL AND modification IS NOT NULL
)
SELECT quote_id, doc_id,
       max(modified_ts) FILTER (WHERE status = 'Creation') AS creation,
       max(modified_ts) FILTER (WHERE status = 'Draft') AS draft,
       max(modified_ts) FILTER (WHERE status = 'Review') AS in_review,
       max(modified_ts) FILTER (WHERE status = 'CD-Approved') AS cd_approved,
       max(modified_ts) FILTER (WHERE status = 'Downloaded') AS downloaded,
       max(modified_ts) FILTER (WHERE status = 'Executed') AS executed,
       max(modified_ts) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM c GROUP BY quote_id, doc_id
