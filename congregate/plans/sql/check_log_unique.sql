-- Reference SQL (DuckDB) for the check_log_unique job, over the landed tables registered as views.
-- Repeated (submission, person) log lines.
SELECT submission_id, person_local_id, count(*) AS lines FROM stg_log GROUP BY ALL HAVING count(*) > 1
