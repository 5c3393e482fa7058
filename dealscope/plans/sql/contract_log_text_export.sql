-- The contract log as pipe-delimited lines.
SELECT coalesce(CAST(quote_id AS VARCHAR), '') || '|' || coalesce(CAST(quote_version AS VARCHAR), '') || '|' ||
       coalesce(doc_id, '') || '|' || coalesce(event, '') || '|' ||
       coalesce(strftime(modified_ts, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(modification, '') AS line
FROM contract_log
