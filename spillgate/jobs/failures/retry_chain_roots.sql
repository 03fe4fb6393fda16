WITH RECURSIVE links AS (
    SELECT DISTINCT failure_id,
        if(retry_of < failure_id AND retry_of IN (SELECT failure_id FROM failure_reports), retry_of, NULL) AS parent
    FROM failure_reports
), traced AS (
    SELECT failure_id, failure_id AS root_id, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.failure_id, root_id, depth + 1 FROM traced JOIN links ON parent = traced.failure_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size FROM traced
