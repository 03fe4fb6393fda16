SELECT error_type, regexp_replace(
    regexp_replace(regexp_extract(error_message, '^[^\n]*'), '''[^'']*''', '<text>', 'g'), '[0-9]+', '<n>', 'g'
) AS pattern, count(*) AS failures, count(DISTINCT application_id) AS applications,
    min(failed_at) AS first_at, max(failed_at) AS last_at, min(failure_id) AS example_id
FROM {{distinct_reports}}
GROUP BY ALL
