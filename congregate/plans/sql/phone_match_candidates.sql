-- Reference SQL (DuckDB) for the phone_match_candidates job, over the landed tables registered as views.
-- Person-user pairs sharing a phone key.
WITH pkeys AS (SELECT DISTINCT pco_person_id, k AS phone_key FROM (SELECT pco_person_id, CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone_number, '[^0-9]', '', 'g') END AS k FROM phones UNION ALL SELECT pco_person_id, CASE WHEN length(regexp_replace(phone_e164, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone_e164, '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(phone_e164, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone_e164, '[^0-9]', '', 'g') END FROM phones) WHERE pco_person_id IS NOT NULL AND length(k) >= 7),
ukeys AS (SELECT DISTINCT es_user_id, CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_key FROM users WHERE length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '1') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) >= 7)
SELECT p.pco_person_id, u.es_user_id, p.phone_key FROM pkeys p JOIN ukeys u ON u.phone_key = p.phone_key
