-- Reference SQL (DuckDB) for the stage_es_locations job, over the landed tables registered as views.
-- Every exported row, conformed to snake case.
SELECT CAST(ID AS VARCHAR) AS es_location_id, Name AS location_name, FullName AS full_name, Hidden AS hidden, Disabled AS disabled, ParentLocations AS parent_locations, LastUpdated AS last_updated, _raw_id AS raw_id, _extracted_at AS extracted_at FROM es_locations
