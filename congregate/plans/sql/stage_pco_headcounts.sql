-- Reference SQL (DuckDB) for the stage_pco_headcounts job, over the landed tables registered as views.
-- Every landed Headcount record, typed; no filter, no de-duplication.
SELECT id AS pco_headcount_id, CAST((attributes->>'total') AS BIGINT) AS total, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'attendance_type'->'data'->>'id') AS pco_attendance_type_id, (relationships->'event_time'->'data'->>'id') AS pco_event_time_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_checkin_records WHERE type = 'Headcount')
