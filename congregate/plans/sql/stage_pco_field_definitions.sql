-- Reference SQL (DuckDB) for the stage_pco_field_definitions job, over the landed tables registered as views.
-- Every landed FieldDefinition record, typed; no filter, no de-duplication.
SELECT id AS pco_field_definition_id, (attributes->>'name') AS field_name, (attributes->>'slug') AS slug, (attributes->>'data_type') AS data_type, CAST((attributes->>'sequence') AS BIGINT) AS sequence, (attributes->>'tab_id') AS tab_id, (attributes->>'deleted_at') AS deleted_at, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_reference WHERE type = 'FieldDefinition')
