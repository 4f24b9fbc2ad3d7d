-- Reference SQL (DuckDB) for the person_history job, over the landed tables registered as views.
-- Versions of each person record with validity intervals.
WITH l AS (
  SELECT id, _extracted_at, attributes, lag(attributes) OVER w AS prev FROM pco_people
  WINDOW w AS (PARTITION BY id ORDER BY _extracted_at, _generation_id, _raw_id)
), s AS (SELECT id, _extracted_at, attributes FROM l WHERE prev IS NULL OR prev <> attributes)
SELECT id, _extracted_at AS valid_from, lead(_extracted_at) OVER (PARTITION BY id ORDER BY _extracted_at) AS valid_to,
  lead(_extracted_at) OVER (PARTITION BY id ORDER BY _extracted_at) IS NULL AS is_current, json_extract_string(attributes, '$.last_name') AS last_name FROM s
