-- Reference SQL (DuckDB) for the stage_pco_check_in_events job, over the landed tables registered as views.
-- Every landed CheckInEvent record, typed; no filter, no de-duplication.
SELECT id AS pco_check_in_event_id, (attributes->>'name') AS event_name, (attributes->>'frequency') AS frequency, CAST((attributes->>'enable_services_integration') AS BOOLEAN) AS enable_services_integration, CAST((attributes->>'pre_select_enabled') AS BOOLEAN) AS pre_select_enabled, CAST((attributes->>'location_times_enabled') AS BOOLEAN) AS location_times_enabled, (attributes->>'integration_key') AS integration_key, CAST((attributes->>'archived_at') AS TIMESTAMPTZ) AS archived_at, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, _raw_id AS raw_id, _extracted_at AS extracted_at FROM (SELECT * FROM pco_reference WHERE type = 'CheckInEvent')
