-- Reference SQL (DuckDB) for the villages_without_gatherings job, over the landed tables registered as views.
-- Villages with no usable submission.
SELECT v.village_id, v.church_code, v.status AS village_status FROM stg_villages v WHERE NOT EXISTS (SELECT 1 FROM stg_submissions s WHERE s.status = 'processed' AND s.gathering_date IS NOT NULL AND s.village_id = v.village_id)
