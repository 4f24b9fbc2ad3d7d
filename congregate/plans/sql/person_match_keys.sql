-- Reference SQL (DuckDB) for the person_match_keys job, over the landed tables registered as views.
-- Normalised name and email keys of people and users.
WITH emails_k_raw AS (SELECT * FROM pco_person_details WHERE type = 'Email' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
emails_k AS (SELECT id AS pco_email_id, (attributes->>'address') AS email_address, CAST((attributes->>'primary') AS BOOLEAN) AS is_primary, CAST((attributes->>'blocked') AS BOOLEAN) AS is_blocked, (attributes->>'location') AS location, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM emails_k_raw)
SELECT 'pco' AS source, p.pco_person_id AS id, lower(regexp_replace(p.first_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS first_key, lower(regexp_replace(p.last_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS last_key, q.ek AS email_key
FROM persons p LEFT JOIN (SELECT pco_person_id, lower(regexp_replace(email_address, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ek FROM emails_k WHERE is_primary AND NOT is_blocked AND lower(regexp_replace(email_address, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> '') q ON q.pco_person_id = p.pco_person_id
UNION ALL
SELECT 'es', es_user_id, lower(regexp_replace(first_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lower(regexp_replace(last_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lower(regexp_replace(username, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) FROM users
