SELECT DISTINCT * REPLACE (failed_at AT TIME ZONE 'UTC' AS failed_at) FROM failure_reports
