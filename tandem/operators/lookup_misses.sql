SELECT q.request_id, q.key,
       CASE WHEN q.key IS NULL THEN 'null'
            WHEN lower(regexp_replace(q.key, '^\s+|\s+$', '', 'g')) IN
                 (SELECT lower(regexp_replace(key, '^\s+|\s+$', '', 'g')) FROM snapshot) THEN 'near'
            ELSE 'unknown' END AS reason
FROM lookup_requests q WHERE q.key IS NULL OR q.key NOT IN (SELECT key FROM snapshot)
