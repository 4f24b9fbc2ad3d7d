-- Reference SQL (DuckDB) for the stream_check_in_daily job, over the landed tables registered as views.
-- Check-ins per campus and UTC day.
SELECT p.pco_campus_id, CAST(timezone('UTC', c.created_at) AS DATE) AS check_date, count(*) AS check_ins, count(DISTINCT c.pco_person_id) AS distinct_people
FROM ci c LEFT JOIN persons p ON p.pco_person_id = c.pco_person_id GROUP BY 1, 2
