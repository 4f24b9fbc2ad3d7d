-- Reference SQL (DuckDB) for the check_attendance_grain job, over the landed tables registered as views.
-- Repeated (gathering, person) rows.
SELECT gathering_key, person_local_id, count(*) AS occurrences FROM attendance_facts GROUP BY ALL HAVING count(*) > 1
