-- Reference SQL (DuckDB) for the stage_pco_emails job, over the landed tables registered as views.
-- Every landed Email record, typed; no filter, no de-duplication.
SELECT id AS pco_email_id, (attributes->>'address') AS email_address, CAST((attributes->>'primary') AS BOOLEAN) AS is_primary, CAST((attributes->>'blocked') AS BOOLEAN) AS is_blocked, (attributes->>'location') AS location, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_person_details WHERE type = 'Email')
