-- Reference SQL (DuckDB) for the stage_pco_phone_numbers job, over the landed tables registered as views.
-- Every landed PhoneNumber record, typed; no filter, no de-duplication.
SELECT id AS pco_phone_id, (attributes->>'number') AS phone_number, (attributes->>'e164') AS phone_e164, (attributes->>'national') AS phone_national, (attributes->>'international') AS phone_international, CAST((attributes->>'primary') AS BOOLEAN) AS is_primary, (attributes->>'location') AS location, (attributes->>'carrier') AS carrier, (attributes->>'country_code') AS country_code, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_person_details WHERE type = 'PhoneNumber')
