-- Reference SQL (DuckDB) for the check_unique_keys job, over the landed tables registered as views.
-- Repeated roster person ids.
SELECT person_local_id AS value, count(*) AS occurrences FROM stg_roster GROUP BY 1 HAVING count(*) > 1
