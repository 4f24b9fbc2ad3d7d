-- Reference SQL (DuckDB) for the es_raw_load job, over the landed tables registered as views.
-- Rows and distinct ids per export and extraction day.
SELECT source, CAST(timezone('UTC', _extracted_at) AS DATE) AS extract_date, count(*) AS rows_read, count(DISTINCT ID) AS distinct_ids FROM (
  SELECT 'users' AS source, ID, _extracted_at FROM es_users UNION ALL SELECT 'groups', ID, _extracted_at FROM es_groups
  UNION ALL SELECT 'locations', ID, _extracted_at FROM es_locations) GROUP BY 1, 2
