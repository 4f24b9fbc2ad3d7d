-- Reference SQL (DuckDB) for the stage_pco_addresses job, over the landed tables registered as views.
-- Every landed Address record, typed; no filter, no de-duplication.
SELECT id AS pco_address_id, (attributes->>'street_line_1') AS street_line_1, (attributes->>'street_line_2') AS street_line_2, (attributes->>'city') AS city, (attributes->>'state') AS state, (attributes->>'zip') AS zip, (attributes->>'country_code') AS country_code, (attributes->>'country_name') AS country_name, CAST((attributes->>'primary') AS BOOLEAN) AS is_primary, (attributes->>'location') AS location, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_person_details WHERE type = 'Address')
