-- Reference SQL (DuckDB) for the load_freshness job, over the landed tables registered as views.
-- Rows, newest extraction and a 7-day trailing mean per table and day.
WITH landed AS (
  SELECT 'pco_people' AS table_name, _extracted_at FROM pco_people UNION ALL SELECT 'pco_person_details', _extracted_at FROM pco_person_details
  UNION ALL SELECT 'pco_checkin_records', _extracted_at FROM pco_checkin_records UNION ALL SELECT 'es_users', _extracted_at FROM es_users
  UNION ALL SELECT 'es_groups', _extracted_at FROM es_groups
), daily AS (SELECT table_name, CAST(timezone('UTC', _extracted_at) AS DATE) AS extract_date, count(*) AS rows, max(_extracted_at) AS newest FROM landed GROUP BY 1, 2)
SELECT table_name, extract_date, rows, newest, avg(rows) OVER (PARTITION BY table_name ORDER BY extract_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trailing_mean FROM daily
