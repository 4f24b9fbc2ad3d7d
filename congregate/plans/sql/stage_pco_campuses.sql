-- Reference SQL (DuckDB) for the stage_pco_campuses job, over the landed tables registered as views.
-- Every landed Campus record, typed; no filter, no de-duplication.
SELECT id AS pco_campus_id, (attributes->>'name') AS campus_name, (attributes->>'city') AS city, (attributes->>'state') AS state, (attributes->>'country') AS country, (attributes->>'street') AS street, (attributes->>'zip') AS zip, (attributes->>'phone_number') AS phone_number, (attributes->>'contact_email_address') AS contact_email, (attributes->>'website') AS website, (attributes->>'time_zone') AS time_zone, CAST((attributes->>'latitude') AS DOUBLE) AS latitude, CAST((attributes->>'longitude') AS DOUBLE) AS longitude, CAST((attributes->>'church_center_enabled') AS BOOLEAN) AS church_center_enabled, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_reference WHERE type = 'Campus')
