-- Reference SQL (DuckDB) for the find_person job, over the landed tables registered as views.
-- Unified people named ' avel ' 'ASHGROVE', ignoring case and padding.
SELECT primary_source, pco_person_id, es_user_id, first_name, last_name, email, match_confidence FROM person_dim WHERE lower(regexp_replace(first_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'avel' AND lower(regexp_replace(last_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'ashgrove'
