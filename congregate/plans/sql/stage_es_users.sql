-- Reference SQL (DuckDB) for the stage_es_users job, over the landed tables registered as views.
-- Every exported row, conformed to snake case.
SELECT CAST(ID AS VARCHAR) AS es_user_id, FirstName AS first_name, LastName AS last_name, UserName AS username, UserType AS user_type, Phone AS phone, City AS city, Site AS site, Tags AS tags, Demographic AS demographic, CurrentGroups AS current_groups, Group_Leader AS group_leader, LastUpdated AS last_updated, _raw_id AS raw_id, _extracted_at AS extracted_at FROM es_users
