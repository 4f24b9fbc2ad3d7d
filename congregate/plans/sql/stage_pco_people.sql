-- Reference SQL (DuckDB) for the stage_pco_people job, over the landed tables registered as views.
-- Every landed Person record, typed; no filter, no de-duplication.
SELECT id AS pco_person_id, (attributes->>'first_name') AS first_name, (attributes->>'last_name') AS last_name, (attributes->>'name') AS full_name, (attributes->>'gender') AS gender, (attributes->>'membership') AS membership, (attributes->>'status') AS status, CAST((attributes->>'birthdate') AS DATE) AS birthdate, CAST((attributes->>'grade') AS BIGINT) AS grade, CAST((attributes->>'child') AS BOOLEAN) AS is_child, CAST((attributes->>'inactivated_at') AS TIMESTAMPTZ) AS inactivated_at, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'primary_campus'->'data'->>'id') AS pco_campus_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_people WHERE type = 'Person')
