-- Reference SQL (DuckDB) for the stage_pco_field_data job, over the landed tables registered as views.
-- Every landed FieldDatum record, typed; no filter, no de-duplication.
SELECT id AS pco_field_data_id, CASE WHEN json_type(attributes->'value') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE (attributes->>'value') END AS field_value, (attributes->>'file_name') AS file_name, (relationships->'customizable'->'data'->>'id') AS pco_person_id, (relationships->'field_definition'->'data'->>'id') AS pco_field_definition_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_person_details WHERE type = 'FieldDatum')
