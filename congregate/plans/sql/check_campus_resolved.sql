-- Reference SQL (DuckDB) for the check_campus_resolved job, over the landed tables registered as views.
-- Active or not-built churches' villages with no campus.
SELECT v.village_id, v.church_code, c.church_name
FROM stg_villages v LEFT JOIN stg_churches c ON c.church_code = v.church_code
LEFT JOIN campus_dim cd ON lower(regexp_replace(cd.campus_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = lower(regexp_replace(c.church_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
WHERE c.status IN ('active', 'not_built') AND cd.pco_campus_id IS NULL
