-- Reference SQL (DuckDB) for the stream_record_upsert job, over the landed tables registered as views.
-- Current state per person record id.
SELECT id, _raw_id, _extracted_at, attributes FROM pco_people
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1
