-- Reference SQL (DuckDB) for the stage_es_groups job, over the landed tables registered as views.
-- Every exported row, conformed to snake case.
SELECT CAST(ID AS VARCHAR) AS es_group_id, Name AS group_name, GroupType AS group_type, Description AS description, Leader AS leader, WeekDay AS weekday, Time AS meeting_time, Sites AS sites, Visibility AS visibility, Created AS created, LastUpdated AS last_updated, _raw_id AS raw_id, _extracted_at AS extracted_at FROM es_groups
