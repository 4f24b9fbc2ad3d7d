-- Reference SQL (DuckDB) for the check_references job, over the landed tables registered as views.
-- Log submission ids with no submission.
SELECT l.submission_id AS value, count(*) AS occurrences FROM stg_log l WHERE NOT EXISTS (SELECT 1 FROM stg_submissions s WHERE s.submission_id = l.submission_id) GROUP BY 1
