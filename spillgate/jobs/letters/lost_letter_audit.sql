WITH reported AS (
    SELECT src_partition, src_offset, count(*) AS n FROM {{distinct_reports}}
    WHERE application_id = 'dispatch-publisher'
    GROUP BY ALL
), sent AS (
    SELECT src_partition, src_offset, count(*) AS n FROM {{distinct_letters}}
    WHERE list_filter(headers, lambda h: h.key = 'dlt-application')[-1].value = 'dispatch-publisher'
        AND src_partition IS NOT NULL AND src_offset IS NOT NULL
    GROUP BY ALL
)
SELECT src_partition, src_offset, coalesce(reported.n, 0) AS reports, coalesce(sent.n, 0) AS letters,
    CASE WHEN reports = 0 THEN 'unreported' WHEN letters < reports THEN 'lost' ELSE 'duplicated' END AS finding
FROM reported FULL JOIN sent USING (src_partition, src_offset)
WHERE reports <> letters
