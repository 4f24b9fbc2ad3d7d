-- What the reference statements share: staged tabs, current records, links and attendance, each block once.
-- A job's own file continues this statement.
WITH RECURSIVE
hc_raw AS (SELECT * FROM pco_checkin_records WHERE type = 'Headcount' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
hc AS (SELECT id AS pco_headcount_id, CAST((attributes->>'total') AS BIGINT) AS total, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'attendance_type'->'data'->>'id') AS pco_attendance_type_id, (relationships->'event_time'->'data'->>'id') AS pco_event_time_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM hc_raw),
ci_raw AS (SELECT * FROM pco_checkin_records WHERE type = 'CheckIn' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
ci AS (SELECT id AS pco_check_in_id, (attributes->>'first_name') AS first_name, (attributes->>'last_name') AS last_name, (attributes->>'kind') AS kind, CAST((attributes->>'number') AS BIGINT) AS check_in_number, (attributes->>'security_code') AS security_code, CAST((attributes->>'one_time_guest') AS BOOLEAN) AS is_one_time_guest, (attributes->>'emergency_contact_name') AS emergency_contact_name, (attributes->>'emergency_contact_phone_number') AS emergency_contact_phone, CAST((attributes->>'confirmed_at') AS TIMESTAMPTZ) AS confirmed_at, CAST((attributes->>'checked_out_at') AS TIMESTAMPTZ) AS checked_out_at, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, (relationships->'event'->'data'->>'id') AS pco_event_id, (relationships->'event_period'->'data'->>'id') AS pco_event_period_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM ci_raw),
persons_raw AS (SELECT * FROM pco_people WHERE type = 'Person' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
persons AS (SELECT id AS pco_person_id, (attributes->>'first_name') AS first_name, (attributes->>'last_name') AS last_name, (attributes->>'name') AS full_name, (attributes->>'gender') AS gender, (attributes->>'membership') AS membership, (attributes->>'status') AS status, CAST((attributes->>'birthdate') AS DATE) AS birthdate, CAST((attributes->>'grade') AS BIGINT) AS grade, CAST((attributes->>'child') AS BOOLEAN) AS is_child, CAST((attributes->>'inactivated_at') AS TIMESTAMPTZ) AS inactivated_at, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'primary_campus'->'data'->>'id') AS pco_campus_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM persons_raw),
emails_l_raw AS (SELECT * FROM pco_person_details WHERE type = 'Email' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
emails_l AS (SELECT id AS pco_email_id, (attributes->>'address') AS email_address, CAST((attributes->>'primary') AS BOOLEAN) AS is_primary, CAST((attributes->>'blocked') AS BOOLEAN) AS is_blocked, (attributes->>'location') AS location, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM emails_l_raw),
users_raw AS (SELECT * FROM es_users QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _extracted_at DESC, _raw_id DESC) = 1),
users AS (SELECT CAST(ID AS VARCHAR) AS es_user_id, FirstName AS first_name, LastName AS last_name, UserName AS username, UserType AS user_type, Phone AS phone, City AS city, Site AS site, Tags AS tags, Demographic AS demographic, CurrentGroups AS current_groups, Group_Leader AS group_leader, LastUpdated AS last_updated, _raw_id AS raw_id, _extracted_at AS extracted_at FROM users_raw),
campuses_raw AS (SELECT * FROM pco_reference WHERE type = 'Campus' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
campuses AS (SELECT id AS pco_campus_id, (attributes->>'name') AS campus_name, (attributes->>'city') AS city, (attributes->>'state') AS state, (attributes->>'country') AS country, (attributes->>'street') AS street, (attributes->>'zip') AS zip, (attributes->>'phone_number') AS phone_number, (attributes->>'contact_email_address') AS contact_email, (attributes->>'website') AS website, (attributes->>'time_zone') AS time_zone, CAST((attributes->>'latitude') AS DOUBLE) AS latitude, CAST((attributes->>'longitude') AS DOUBLE) AS longitude, CAST((attributes->>'church_center_enabled') AS BOOLEAN) AS church_center_enabled, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, _raw_id AS raw_id, _extracted_at AS extracted_at FROM campuses_raw),
locations_raw AS (SELECT * FROM es_locations QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _extracted_at DESC, _raw_id DESC) = 1),
locations AS (SELECT CAST(ID AS VARCHAR) AS es_location_id, Name AS location_name, FullName AS full_name, Hidden AS hidden, Disabled AS disabled, ParentLocations AS parent_locations, LastUpdated AS last_updated, _raw_id AS raw_id, _extracted_at AS extracted_at FROM locations_raw),
campus_dim AS (
  SELECT c.pco_campus_id, c.campus_name, c.city, c.state, m.es_location_id
  FROM campuses c LEFT JOIN (
    SELECT DISTINCT c2.pco_campus_id, l.es_location_id FROM campuses c2 JOIN locations l
      ON lower(c2.campus_name) = lower(l.location_name) OR (lower(c2.campus_name) = 'salt lake' AND lower(l.location_name) = 'salt lake city')
  ) m ON m.pco_campus_id = c.pco_campus_id
),
pk AS (SELECT pco_person_id, pco_campus_id, lower(regexp_replace(first_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS fk, lower(regexp_replace(last_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS lk FROM persons),
uk AS (SELECT es_user_id, site, lower(regexp_replace(first_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS fk, lower(regexp_replace(last_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS lk, lower(regexp_replace(username, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ek FROM users),
qe AS (SELECT pco_person_id, lower(regexp_replace(email_address, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ek FROM emails_l WHERE is_primary AND NOT is_blocked AND lower(regexp_replace(email_address, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> ''),
email_links AS (
  SELECT DISTINCT qe.pco_person_id, uk.es_user_id FROM qe JOIN uk ON uk.ek = qe.ek WHERE qe.pco_person_id IN (SELECT pco_person_id FROM persons)
),
pc AS (SELECT fk, lk, count(*) AS pco_count FROM pk GROUP BY ALL),
ec AS (SELECT fk, lk, count(*) AS es_count FROM uk GROUP BY ALL),
name_pairs AS (
  SELECT p.pco_person_id, u.es_user_id, pc.pco_count, ec.es_count,
    coalesce(EXISTS (SELECT 1 FROM campus_dim cd WHERE cd.pco_campus_id = p.pco_campus_id AND cd.es_location_id IS NOT NULL AND contains(u.site, cd.es_location_id)), false) AS campus_match
  FROM pk p JOIN uk u ON u.fk = p.fk AND u.lk = p.lk
  JOIN pc ON pc.fk = p.fk AND pc.lk = p.lk JOIN ec ON ec.fk = p.fk AND ec.lk = p.lk
  WHERE p.pco_person_id NOT IN (SELECT pco_person_id FROM email_links) AND u.es_user_id NOT IN (SELECT es_user_id FROM email_links)
),
links AS (
  SELECT pco_person_id, es_user_id, 'email' AS match_method, 'exact' AS match_confidence, CAST(NULL AS BOOLEAN) AS campus_match, CAST(NULL AS BIGINT) AS pco_count, CAST(NULL AS BIGINT) AS es_count FROM email_links
  UNION ALL
  SELECT pco_person_id, es_user_id, 'name',
    CASE WHEN pco_count = 1 AND es_count = 1 THEN 'exact'
         WHEN pco_count = 1 OR es_count = 1 THEN CASE WHEN campus_match THEN 'exact' ELSE 'likely' END
         ELSE CASE WHEN campus_match THEN 'likely' ELSE 'ambiguous' END END,
    campus_match, pco_count, es_count FROM name_pairs
),
best AS (
  SELECT pco_person_id, es_user_id, match_method, match_confidence, campus_match FROM links
  QUALIFY row_number() OVER (PARTITION BY pco_person_id ORDER BY CASE match_method WHEN 'email' THEN 0 ELSE 1 END,
    CASE match_confidence WHEN 'exact' THEN 0 WHEN 'likely' THEN 1 ELSE 2 END, coalesce(campus_match, false) DESC, es_user_id DESC) = 1
),
churches_t AS (SELECT nullif(regexp_replace(church_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS church_code, nullif(regexp_replace(church_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS church_name, nullif(regexp_replace(church_sk, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS church_sk, nullif(regexp_replace(workbook_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS workbook_id, nullif(regexp_replace(form_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS form_id, nullif(regexp_replace(church_email, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS church_email, nullif(regexp_replace(school_year_start_date, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS school_year_start_date, nullif(regexp_replace(last_response_at, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS last_response_at, nullif(regexp_replace(status, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS status, nullif(regexp_replace(created_at, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS created_at FROM shep_churches),
stg_churches AS (
  SELECT
    church_code AS church_code,
    church_name AS church_name,
    CASE WHEN regexp_full_match(church_sk, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(try_cast(church_sk AS DOUBLE)) < 9e18 THEN CAST(floor(try_cast(church_sk AS DOUBLE)) AS BIGINT) END AS church_sk,
    workbook_id AS workbook_id,
    form_id AS form_id,
    church_email AS church_email,
    CASE WHEN regexp_matches(school_year_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(school_year_start_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(school_year_start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_extract(school_year_start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(school_year_start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}(\s|$)') THEN CAST(try_strptime((regexp_extract(school_year_start_date, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(school_year_start_date, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(school_year_start_date, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(school_year_start_date, '[0-9]+(\.[0-9]+)?') AND floor(CAST(school_year_start_date AS DOUBLE)) <= 2958465 THEN DATE '1899-12-30' + CAST(floor(CAST(school_year_start_date AS DOUBLE)) AS INTEGER) END AS school_year_start_date,
    timezone('America/Los_Angeles', CASE WHEN regexp_matches(last_response_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{1,2}:[0-9]{2}') THEN try_strptime(replace(last_response_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(last_response_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_response_at, '%Y-%m-%d') WHEN regexp_matches(last_response_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(last_response_at, '\s+', ' ', 'g'), '%m/%d/%Y %H:%M:%S') WHEN regexp_full_match(last_response_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(last_response_at, '%m/%d/%Y') WHEN regexp_full_match(last_response_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime((regexp_extract(last_response_at, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(last_response_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(last_response_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') WHEN regexp_full_match(last_response_at, '[0-9]+(\.[0-9]+)?') AND round(CAST(last_response_at AS DOUBLE) * 86400) < 2958466 * 86400.0 THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(last_response_at AS DOUBLE) * 86400) AS BIGINT)) END) AS last_response_at,
    lower(status) AS status,
    timezone('America/Los_Angeles', CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{1,2}:[0-9]{2}') THEN try_strptime(replace(created_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_at, '%Y-%m-%d') WHEN regexp_matches(created_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(created_at, '\s+', ' ', 'g'), '%m/%d/%Y %H:%M:%S') WHEN regexp_full_match(created_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(created_at, '%m/%d/%Y') WHEN regexp_full_match(created_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime((regexp_extract(created_at, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(created_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(created_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') WHEN regexp_full_match(created_at, '[0-9]+(\.[0-9]+)?') AND round(CAST(created_at AS DOUBLE) * 86400) < 2958466 * 86400.0 THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(created_at AS DOUBLE) * 86400) AS BIGINT)) END) AS created_at
  FROM churches_t WHERE church_code IS NOT NULL
),
villages_t AS (SELECT nullif(regexp_replace(village_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS village_id, nullif(regexp_replace(church_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS church_code, nullif(regexp_replace(village_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS village_name, nullif(regexp_replace(tab_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS tab_name, nullif(regexp_replace(leader_names, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS leader_names, nullif(regexp_replace(status, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS status, nullif(regexp_replace(created_at, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS created_at, nullif(regexp_replace(academic_year, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS academic_year FROM shep_villages),
stg_villages AS (
  SELECT
    village_id AS village_id,
    church_code AS church_code,
    village_name AS village_name,
    tab_name AS tab_name,
    leader_names AS leader_names,
    lower(status) AS status,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(created_at, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(created_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_extract(created_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(created_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}(\s|$)') THEN CAST(try_strptime((regexp_extract(created_at, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(created_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(created_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(created_at, '[0-9]+(\.[0-9]+)?') AND floor(CAST(created_at AS DOUBLE)) <= 2958465 THEN DATE '1899-12-30' + CAST(floor(CAST(created_at AS DOUBLE)) AS INTEGER) END AS created_date,
    academic_year AS academic_year
  FROM villages_t WHERE village_id IS NOT NULL
),
roster_t AS (SELECT nullif(regexp_replace(village_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS village_id, nullif(regexp_replace(person_local_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS person_local_id, nullif(regexp_replace(display_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS display_name, nullif(regexp_replace(choice_label, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS choice_label, nullif(regexp_replace(completeness, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS completeness, nullif(regexp_replace(first_seen_at, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS first_seen_at, nullif(regexp_replace(retired_at, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS retired_at, nullif(regexp_replace(superseded_by, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS superseded_by FROM shep_roster),
stg_roster AS (
  SELECT
    village_id AS village_id,
    person_local_id AS person_local_id,
    display_name AS display_name,
    choice_label AS choice_label,
    lower(completeness) AS name_completeness,
    CASE WHEN regexp_matches(first_seen_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(first_seen_at, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(first_seen_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_extract(first_seen_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(first_seen_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}(\s|$)') THEN CAST(try_strptime((regexp_extract(first_seen_at, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(first_seen_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(first_seen_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(first_seen_at, '[0-9]+(\.[0-9]+)?') AND floor(CAST(first_seen_at AS DOUBLE)) <= 2958465 THEN DATE '1899-12-30' + CAST(floor(CAST(first_seen_at AS DOUBLE)) AS INTEGER) END AS first_seen_date,
    CASE WHEN regexp_matches(retired_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(retired_at, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(retired_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_extract(retired_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(retired_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}(\s|$)') THEN CAST(try_strptime((regexp_extract(retired_at, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(retired_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(retired_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(retired_at, '[0-9]+(\.[0-9]+)?') AND floor(CAST(retired_at AS DOUBLE)) <= 2958465 THEN DATE '1899-12-30' + CAST(floor(CAST(retired_at AS DOUBLE)) AS INTEGER) END AS retired_date,
    superseded_by AS superseded_by
  FROM roster_t WHERE person_local_id IS NOT NULL
),
submissions_t AS (SELECT nullif(regexp_replace(submission_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS submission_id, nullif(regexp_replace(church_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS church_code, nullif(regexp_replace(village_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS village_id, nullif(regexp_replace(gathering_date, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS gathering_date, nullif(regexp_replace(gathering_type, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS gathering_type, nullif(regexp_replace(activity_label, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS activity_label, nullif(regexp_replace(guest_count, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS guest_count, nullif(regexp_replace(attendee_count, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS attendee_count, nullif(regexp_replace(submitted_by, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS submitted_by, nullif(regexp_replace(submitted_at, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS submitted_at, nullif(regexp_replace(processed_at, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS processed_at, nullif(regexp_replace(status, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS status FROM shep_submissions),
stg_submissions AS (
  SELECT
    submission_id AS submission_id,
    church_code AS church_code,
    village_id AS village_id,
    CASE WHEN regexp_matches(gathering_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(gathering_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(gathering_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(regexp_extract(gathering_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y') AS DATE) WHEN regexp_matches(gathering_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}(\s|$)') THEN CAST(try_strptime((regexp_extract(gathering_date, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(gathering_date, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(gathering_date, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(gathering_date, '[0-9]+(\.[0-9]+)?') AND floor(CAST(gathering_date AS DOUBLE)) <= 2958465 THEN DATE '1899-12-30' + CAST(floor(CAST(gathering_date AS DOUBLE)) AS INTEGER) END AS gathering_date,
    gathering_type AS gathering_type,
    activity_label AS activity_label,
    CASE WHEN regexp_full_match(guest_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(try_cast(guest_count AS DOUBLE)) < 9e18 THEN CAST(floor(try_cast(guest_count AS DOUBLE)) AS BIGINT) END AS guest_count,
    CASE WHEN regexp_full_match(attendee_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(try_cast(attendee_count AS DOUBLE)) < 9e18 THEN CAST(floor(try_cast(attendee_count AS DOUBLE)) AS BIGINT) END AS reported_attendee_count,
    lower(submitted_by) AS submitted_by,
    timezone('America/Los_Angeles', CASE WHEN regexp_matches(submitted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{1,2}:[0-9]{2}') THEN try_strptime(replace(submitted_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(submitted_at, '%Y-%m-%d') WHEN regexp_matches(submitted_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(submitted_at, '\s+', ' ', 'g'), '%m/%d/%Y %H:%M:%S') WHEN regexp_full_match(submitted_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(submitted_at, '%m/%d/%Y') WHEN regexp_full_match(submitted_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime((regexp_extract(submitted_at, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(submitted_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(submitted_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') WHEN regexp_full_match(submitted_at, '[0-9]+(\.[0-9]+)?') AND round(CAST(submitted_at AS DOUBLE) * 86400) < 2958466 * 86400.0 THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(submitted_at AS DOUBLE) * 86400) AS BIGINT)) END) AS submitted_at,
    timezone('America/Los_Angeles', CASE WHEN regexp_matches(processed_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{1,2}:[0-9]{2}') THEN try_strptime(replace(processed_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(processed_at, '%Y-%m-%d') WHEN regexp_matches(processed_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(processed_at, '\s+', ' ', 'g'), '%m/%d/%Y %H:%M:%S') WHEN regexp_full_match(processed_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(processed_at, '%m/%d/%Y') WHEN regexp_full_match(processed_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime((regexp_extract(processed_at, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(processed_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(processed_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') WHEN regexp_full_match(processed_at, '[0-9]+(\.[0-9]+)?') AND round(CAST(processed_at AS DOUBLE) * 86400) < 2958466 * 86400.0 THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(processed_at AS DOUBLE) * 86400) AS BIGINT)) END) AS processed_at,
    lower(status) AS status
  FROM submissions_t WHERE submission_id IS NOT NULL
),
log_t AS (SELECT nullif(regexp_replace(submission_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS submission_id, nullif(regexp_replace(village_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS village_id, nullif(regexp_replace(person_local_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS person_local_id, nullif(regexp_replace(person_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS person_name, nullif(regexp_replace(attended_flag, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS attended_flag, nullif(regexp_replace(loaded_at, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS loaded_at FROM shep_attendance_log),
stg_log AS (
  SELECT
    submission_id AS submission_id,
    village_id AS village_id,
    person_local_id AS person_local_id,
    person_name AS person_name_at_submission,
    coalesce((CASE WHEN regexp_full_match(attended_flag, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(try_cast(attended_flag AS DOUBLE)) < 9e18 THEN CAST(floor(try_cast(attended_flag AS DOUBLE)) AS BIGINT) END) = 1, false) AS attended_flag,
    timezone('America/Los_Angeles', CASE WHEN regexp_matches(loaded_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{1,2}:[0-9]{2}') THEN try_strptime(replace(loaded_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(loaded_at, '%Y-%m-%d') WHEN regexp_matches(loaded_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{2}') THEN try_strptime(regexp_replace(loaded_at, '\s+', ' ', 'g'), '%m/%d/%Y %H:%M:%S') WHEN regexp_full_match(loaded_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(loaded_at, '%m/%d/%Y') WHEN regexp_full_match(loaded_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime((regexp_extract(loaded_at, '^([0-9]{1,2}/[0-9]{1,2}/)', 1) || CASE WHEN CAST(regexp_extract(loaded_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1) AS INTEGER) >= 69 THEN '19' ELSE '20' END || regexp_extract(loaded_at, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})', 1)), '%m/%d/%Y') WHEN regexp_full_match(loaded_at, '[0-9]+(\.[0-9]+)?') AND round(CAST(loaded_at AS DOUBLE) * 86400) < 2958466 * 86400.0 THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(loaded_at AS DOUBLE) * 86400) AS BIGINT)) END) AS loaded_at
  FROM log_t WHERE submission_id IS NOT NULL AND person_local_id IS NOT NULL
),
roster_rows AS (SELECT DISTINCT ON (person_local_id) * FROM stg_roster),
walk AS (
  WITH RECURSIVE w(start_id, cur_id, hops, path) AS (
    SELECT person_local_id, person_local_id, 0, [person_local_id] FROM roster_rows
    UNION ALL
    SELECT w.start_id, r.superseded_by, w.hops + 1, list_append(w.path, r.superseded_by)
    FROM w JOIN roster_rows r ON r.person_local_id = w.cur_id
    WHERE r.superseded_by IS NOT NULL AND NOT list_contains(w.path, r.superseded_by)
  )
  SELECT * FROM w
),
ends AS (
  SELECT w.start_id, w.cur_id, w.hops FROM walk w JOIN roster_rows r ON r.person_local_id = w.cur_id AND r.superseded_by IS NULL
),
chains AS (
  SELECT r.person_local_id, r.village_id, coalesce(e.cur_id, r.person_local_id) AS current_person_local_id,
         CAST(coalesce(e.hops, 0) AS BIGINT) AS hops, coalesce(e.cur_id, r.person_local_id) = r.person_local_id AS is_current,
         r.retired_date, r.first_seen_date, r.superseded_by
  FROM roster_rows r LEFT JOIN ends e ON e.start_id = r.person_local_id
),
usable AS (SELECT * FROM stg_submissions WHERE status = 'processed' AND gathering_date IS NOT NULL),
resolved AS (
  SELECT s.village_id, s.church_code, s.gathering_date, coalesce(c.current_person_local_id, l.person_local_id) AS person_local_id
  FROM stg_log l JOIN usable s ON l.submission_id = s.submission_id
  LEFT JOIN chains c ON c.person_local_id = l.person_local_id
  WHERE l.attended_flag
  GROUP BY ALL
),
windows AS (
  SELECT m.person_local_id, m.village_id,
    CASE WHEN seen.first_seen IS NULL THEN a.first_attended WHEN a.first_attended IS NULL THEN seen.first_seen ELSE least(seen.first_seen, a.first_attended) END AS window_start,
    CASE WHEN m.retired_date IS NOT NULL THEN greatest(m.retired_date, coalesce(a.last_attended, m.retired_date)) END AS window_end,
    a.first_attended, a.last_attended, CAST(coalesce(a.n, 0) AS BIGINT) AS attended_count, m.retired_date
  FROM (SELECT * FROM chains WHERE is_current) m
  LEFT JOIN (SELECT current_person_local_id AS pid, min(first_seen_date) AS first_seen FROM chains GROUP BY 1) seen ON seen.pid = m.person_local_id
  LEFT JOIN (SELECT person_local_id AS pid, min(gathering_date) AS first_attended, max(gathering_date) AS last_attended, count(*) AS n FROM resolved GROUP BY 1) a ON a.pid = m.person_local_id
),
gatherings AS (
  SELECT village_id, church_code, gathering_date,
    CAST(sum(coalesce(guest_count, 0)) AS BIGINT) AS guest_total, max(reported_attendee_count) AS reported_max, CAST(count(*) AS BIGINT) AS submission_count,
    md5(village_id || '|' || church_code || '|' || strftime(gathering_date, '%Y-%m-%d')) AS gathering_key
  FROM usable GROUP BY 1, 2, 3
),
eligible_pairs AS (
  SELECT g.gathering_key, g.village_id, g.church_code, g.gathering_date, w.person_local_id
  FROM gatherings g JOIN windows w ON w.village_id = g.village_id
   AND w.window_start <= g.gathering_date AND (w.window_end IS NULL OR g.gathering_date <= w.window_end)
),
gathering_facts AS (
  SELECT g.gathering_key, g.village_id, g.church_code, g.gathering_date,
    CAST(coalesce(a.n, 0) AS BIGINT) AS attendee_count, CAST(coalesce(e.n, 0) AS BIGINT) AS eligible_count,
    CAST(coalesce(e.n, 0) - coalesce(a.n, 0) AS BIGINT) AS absent_count,
    CASE WHEN coalesce(e.n, 0) > 0 THEN coalesce(a.n, 0) / e.n END AS attendance_rate,
    g.guest_total, g.reported_max, g.submission_count,
    CAST(isoyear(g.gathering_date) AS BIGINT) AS iso_year, CAST(weekofyear(g.gathering_date) AS BIGINT) AS iso_week,
    CAST(date_trunc('week', g.gathering_date) AS DATE) AS week_start
  FROM gatherings g
  LEFT JOIN (SELECT village_id, church_code, gathering_date, count(DISTINCT person_local_id) AS n FROM resolved GROUP BY ALL) a
    ON a.village_id IS NOT DISTINCT FROM g.village_id AND a.church_code IS NOT DISTINCT FROM g.church_code AND a.gathering_date = g.gathering_date
  LEFT JOIN (SELECT village_id, gathering_date, count(DISTINCT person_local_id) AS n FROM
               (SELECT DISTINCT g2.village_id, g2.gathering_date, w.person_local_id FROM (SELECT DISTINCT village_id, gathering_date FROM gatherings) g2
                JOIN windows w ON w.village_id = g2.village_id AND w.window_start <= g2.gathering_date AND (w.window_end IS NULL OR g2.gathering_date <= w.window_end))
             GROUP BY ALL) e
    ON e.village_id = g.village_id AND e.gathering_date = g.gathering_date
),
attendance_facts AS (
  SELECT md5(md5(village_id || '|' || church_code || '|' || strftime(gathering_date, '%Y-%m-%d')) || '|' || person_local_id) AS attendance_key,
    md5(village_id || '|' || church_code || '|' || strftime(gathering_date, '%Y-%m-%d')) AS gathering_key,
    village_id, church_code, gathering_date, person_local_id, bool_or(seen) AS attended
  FROM (SELECT village_id, church_code, gathering_date, person_local_id, false AS seen FROM eligible_pairs
        UNION ALL SELECT village_id, church_code, gathering_date, person_local_id, true FROM resolved)
  GROUP BY village_id, church_code, gathering_date, person_local_id
),
groups_raw AS (SELECT * FROM es_groups QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _extracted_at DESC, _raw_id DESC) = 1),
groups AS (SELECT CAST(ID AS VARCHAR) AS es_group_id, Name AS group_name, GroupType AS group_type, Description AS description, Leader AS leader, WeekDay AS weekday, Time AS meeting_time, Sites AS sites, Visibility AS visibility, Created AS created, LastUpdated AS last_updated, _raw_id AS raw_id, _extracted_at AS extracted_at FROM groups_raw),
engagement AS (
  SELECT m.person_local_id, m.village_id,
    CAST(coalesce(g.eligible, 0) AS BIGINT) AS eligible, CAST(coalesce(g.attended, 0) AS BIGINT) AS attended,
    CAST(coalesce(g.eligible, 0) - coalesce(g.attended, 0) AS BIGINT) AS missed,
    CASE WHEN coalesce(g.eligible, 0) > 0 THEN g.attended / g.eligible END AS attendance_rate,
    CASE WHEN g.recent_rows > 0 THEN g.recent_hits / g.recent_rows END AS recent_rate,
    g.first_eligible, g.last_eligible, g.last_attended,
    CAST(coalesce(g.miss_streak, 0) AS BIGINT) AS miss_streak,
    CASE WHEN m.retired_date IS NOT NULL THEN 'retired' WHEN coalesce(g.eligible, 0) = 0 THEN 'no_data'
         WHEN coalesce(g.miss_streak, 0) >= 3 THEN 'drifting' WHEN coalesce(g.miss_streak, 0) >= 2 THEN 'watch' ELSE 'engaged' END AS status
  FROM (SELECT * FROM chains WHERE is_current) m
  LEFT JOIN (
    SELECT f.person_local_id, f.village_id, count(*) AS eligible, count(*) FILTER (WHERE attended) AS attended,
      count(*) FILTER (WHERE gathering_date >= (SELECT max(CAST(timezone('America/Los_Angeles', loaded_at) AS DATE)) FROM stg_log) - 28) AS recent_rows,
      count(*) FILTER (WHERE attended AND gathering_date >= (SELECT max(CAST(timezone('America/Los_Angeles', loaded_at) AS DATE)) FROM stg_log) - 28) AS recent_hits,
      min(gathering_date) AS first_eligible, max(gathering_date) AS last_eligible,
      max(gathering_date) FILTER (WHERE attended) AS last_attended,
      count(*) FILTER (WHERE lh.last_hit IS NULL OR f.gathering_date > lh.last_hit) AS miss_streak
    FROM attendance_facts f
    LEFT JOIN (SELECT person_local_id, village_id, max(gathering_date) FILTER (WHERE attended) AS last_hit FROM attendance_facts GROUP BY ALL) lh
      ON lh.person_local_id IS NOT DISTINCT FROM f.person_local_id AND lh.village_id IS NOT DISTINCT FROM f.village_id
    GROUP BY f.person_local_id, f.village_id
  ) g ON g.person_local_id = m.person_local_id
),
emails_raw AS (SELECT * FROM pco_person_details WHERE type = 'Email' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
emails AS (SELECT id AS pco_email_id, (attributes->>'address') AS email_address, CAST((attributes->>'primary') AS BOOLEAN) AS is_primary, CAST((attributes->>'blocked') AS BOOLEAN) AS is_blocked, (attributes->>'location') AS location, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM emails_raw),
phones_raw AS (SELECT * FROM pco_person_details WHERE type = 'PhoneNumber' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
phones AS (SELECT id AS pco_phone_id, (attributes->>'number') AS phone_number, (attributes->>'e164') AS phone_e164, (attributes->>'national') AS phone_national, (attributes->>'international') AS phone_international, CAST((attributes->>'primary') AS BOOLEAN) AS is_primary, (attributes->>'location') AS location, (attributes->>'carrier') AS carrier, (attributes->>'country_code') AS country_code, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM phones_raw),
addresses_raw AS (SELECT * FROM pco_person_details WHERE type = 'Address' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
addresses AS (SELECT id AS pco_address_id, (attributes->>'street_line_1') AS street_line_1, (attributes->>'street_line_2') AS street_line_2, (attributes->>'city') AS city, (attributes->>'state') AS state, (attributes->>'zip') AS zip, (attributes->>'country_code') AS country_code, (attributes->>'country_name') AS country_name, CAST((attributes->>'primary') AS BOOLEAN) AS is_primary, (attributes->>'location') AS location, CAST((attributes->>'created_at') AS TIMESTAMPTZ) AS created_at, CAST((attributes->>'updated_at') AS TIMESTAMPTZ) AS updated_at, (relationships->'person'->'data'->>'id') AS pco_person_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM addresses_raw),
e AS (SELECT pco_person_id, email_address FROM emails WHERE is_primary AND NOT is_blocked QUALIFY row_number() OVER (PARTITION BY pco_person_id ORDER BY updated_at DESC NULLS LAST, pco_email_id DESC) = 1),
p AS (SELECT pco_person_id, phone_number, carrier AS phone_carrier FROM phones WHERE is_primary QUALIFY row_number() OVER (PARTITION BY pco_person_id ORDER BY updated_at DESC NULLS LAST, pco_phone_id DESC) = 1),
a AS (SELECT pco_person_id, street_line_1 AS street, city, state, zip, country_name AS country FROM addresses WHERE is_primary QUALIFY row_number() OVER (PARTITION BY pco_person_id ORDER BY updated_at DESC NULLS LAST, pco_address_id DESC) = 1),
ids AS (SELECT pco_person_id FROM e UNION SELECT pco_person_id FROM p UNION SELECT pco_person_id FROM a),
contacts AS (
  SELECT ids.pco_person_id, e.email_address, p.phone_number, p.phone_carrier, a.street, a.city, a.state, a.zip, a.country
  FROM ids LEFT JOIN e ON e.pco_person_id IS NOT DISTINCT FROM ids.pco_person_id
  LEFT JOIN p ON p.pco_person_id IS NOT DISTINCT FROM ids.pco_person_id
  LEFT JOIN a ON a.pco_person_id IS NOT DISTINCT FROM ids.pco_person_id
),
field_data_raw AS (SELECT * FROM pco_person_details WHERE type = 'FieldDatum' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
field_data AS (SELECT id AS pco_field_data_id, CASE WHEN json_type(attributes->'value') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE (attributes->>'value') END AS field_value, (attributes->>'file_name') AS file_name, (relationships->'customizable'->'data'->>'id') AS pco_person_id, (relationships->'field_definition'->'data'->>'id') AS pco_field_definition_id, _raw_id AS raw_id, _extracted_at AS extracted_at FROM field_data_raw),
definitions_raw AS (SELECT * FROM pco_reference WHERE type = 'FieldDefinition' QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _generation_id DESC, _raw_id DESC) = 1),
definitions AS (SELECT id AS pco_field_definition_id, (attributes->>'name') AS field_name, (attributes->>'slug') AS slug, (attributes->>'data_type') AS data_type, CAST((attributes->>'sequence') AS BIGINT) AS sequence, (attributes->>'tab_id') AS tab_id, (attributes->>'deleted_at') AS deleted_at, _raw_id AS raw_id, _extracted_at AS extracted_at FROM definitions_raw),
custom_fields AS (
  SELECT f.pco_person_id, max(CASE WHEN d.slug = 'baptized' THEN f.field_value END) AS is_baptized, max(CASE WHEN d.slug = 'baptism_date' THEN f.field_value END) AS baptism_date, max(CASE WHEN d.slug = 'baptism_details' THEN f.field_value END) AS baptism_details, max(CASE WHEN d.slug = 'network_baptism_site' THEN f.field_value END) AS baptism_site, max(CASE WHEN d.slug = 'school_year' THEN f.field_value END) AS school_year, max(CASE WHEN d.slug = 'demographic' THEN f.field_value END) AS demographic, max(CASE WHEN d.slug = 'major' THEN f.field_value END) AS major, max(CASE WHEN d.slug = 'employment' THEN f.field_value END) AS employment, max(CASE WHEN d.slug = 'vocation' THEN f.field_value END) AS vocation, max(CASE WHEN d.slug = 'ownership_start_date' THEN f.field_value END) AS ownership_start_date, max(CASE WHEN d.slug = 'ownership_end_date' THEN f.field_value END) AS ownership_end_date, max(CASE WHEN d.slug = 'village_leaders' THEN f.field_value END) AS village_leaders, max(CASE WHEN d.slug = 'huddle_leader' THEN f.field_value END) AS huddle_leader, max(CASE WHEN d.slug = 'serving' THEN f.field_value END) AS serving, max(CASE WHEN d.slug = 'skills_interests' THEN f.field_value END) AS skills_interests, max(CASE WHEN d.slug = 'send_trips' THEN f.field_value END) AS send_trips, max(CASE WHEN d.slug = 'affinity_group' THEN f.field_value END) AS affinity_group, max(CASE WHEN d.slug = '1_apest_result' THEN f.field_value END) AS apest_result_1, max(CASE WHEN d.slug = '2_apest_result' THEN f.field_value END) AS apest_result_2, max(CASE WHEN d.slug = 'discipleship_type' THEN f.field_value END) AS discipleship_type, max(CASE WHEN d.slug = 'staff_role' THEN f.field_value END) AS staff_role, max(CASE WHEN d.slug = 'archived_campus' THEN f.field_value END) AS archived_campus
  FROM field_data f JOIN definitions d ON d.pco_field_definition_id = f.pco_field_definition_id
  GROUP BY f.pco_person_id
),
person_dim AS (
  SELECT 'pco' AS primary_source, p.pco_person_id, b.es_user_id, b.match_method, b.match_confidence, p.first_name, p.last_name, p.full_name,
    c.email_address AS email, p.pco_campus_id, f.baptism_site
  FROM persons p LEFT JOIN best b ON b.pco_person_id = p.pco_person_id
  LEFT JOIN contacts c ON c.pco_person_id = p.pco_person_id LEFT JOIN custom_fields f ON f.pco_person_id = p.pco_person_id
  UNION ALL
  SELECT 'es_only', NULL, u.es_user_id, NULL, NULL, u.first_name, u.last_name, u.first_name || ' ' || u.last_name, u.username, NULL, NULL
  FROM users u WHERE u.es_user_id NOT IN (SELECT es_user_id FROM links)
),
trends AS (
  SELECT gathering_key, village_id, gathering_date, attendee_count,
    row_number() OVER w AS gathering_number,
    lag(gathering_date) OVER w AS previous_date, lag(attendee_count) OVER w AS previous_count,
    CAST(gathering_date - lag(gathering_date) OVER w AS BIGINT) AS days_since_previous,
    attendee_count - lag(attendee_count) OVER w AS attendee_change,
    CAST(round(avg(attendee_count) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 1) AS DOUBLE) AS trailing_avg,
    gathering_date = max(gathering_date) OVER (PARTITION BY village_id) AS is_latest,
    CAST((SELECT max(CAST(timezone('America/Los_Angeles', loaded_at) AS DATE)) FROM stg_log) - max(gathering_date) OVER (PARTITION BY village_id) AS BIGINT) AS days_since_village_met,
    coalesce(reported_max IS NOT NULL AND attendee_count <> reported_max, false) AS differs_from_reported,
    eligible_count, attendance_rate, church_code, week_start
  FROM gathering_facts
  WINDOW w AS (PARTITION BY village_id ORDER BY gathering_date, gathering_key NULLS FIRST)
)
