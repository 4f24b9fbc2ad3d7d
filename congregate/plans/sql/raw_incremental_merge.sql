-- Reference SQL (DuckDB) for the raw_incremental_merge job, over the landed tables registered as views.
-- Newest landed row per person record id.
SELECT id, _raw_id, _extracted_at, _generation_id FROM pco_people
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1
