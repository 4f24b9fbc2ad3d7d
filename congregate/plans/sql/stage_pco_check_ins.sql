-- Reference SQL (DuckDB) for the stage_pco_check_ins job, over the landed tables registered as views.
-- Every landed CheckIn record, typed; no filter, no de-duplication.
SELECT id AS pco_check_in_id, (attributes->>'first_name') AS first_name, (attributes->>'last_name') AS last_name, (attributes->>'kind') AS kind, CAST((attributes->>'number') AS BIGINT) AS check_in_number, (attributes->>'security_code') AS security_code, CAST((attributes->>'one_time_guest') AS BOOLEAN) AS is_one_time_guest, (attributes->>'emergency_contact_name') AS emergency_contact_name, (attributes->>'emergency_contact_phone_number') AS emergency_contact_phone, CAST((attributes->>'confirmed_at') AS TIMESTAMPTZ) AS confirmed_at, CAST((attributes->>'checked_out_at') AS TIMESTAMPTZ) AS checked_out_at, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, (relationships->'event'->'data'->>'id') AS pco_event_id, (relationships->'event_period'->'data'->>'id') AS pco_event_period_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_checkin_records WHERE type = 'CheckIn')
