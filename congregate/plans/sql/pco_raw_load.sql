-- Reference SQL (DuckDB) for the pco_raw_load job, over the landed tables registered as views.
-- Rows and distinct ids per record type and extraction day.
SELECT type AS record_type, CAST(timezone('UTC', _extracted_at) AS DATE) AS extract_date, count(*) AS rows_read, count(DISTINCT id) AS distinct_ids FROM (
  SELECT type, id, _extracted_at FROM pco_reference UNION ALL SELECT type, id, _extracted_at FROM pco_people
  UNION ALL SELECT type, id, _extracted_at FROM pco_person_details UNION ALL SELECT type, id, _extracted_at FROM pco_checkin_records) GROUP BY 1, 2
