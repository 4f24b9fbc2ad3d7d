-- Reference SQL (DuckDB) for the check_accepted_values job, over the landed tables registered as views.
-- Submission statuses outside the accepted list.
SELECT status AS value, count(*) AS occurrences FROM stg_submissions WHERE status IS NOT NULL AND status NOT IN ('processed', 'pending', 'error') GROUP BY 1
