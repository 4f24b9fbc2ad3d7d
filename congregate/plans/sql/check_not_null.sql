-- Reference SQL (DuckDB) for the check_not_null job, over the landed tables registered as views.
-- Submissions without a gathering date, with the raw cell.
SELECT s.submission_id, r.gathering_date AS raw_gathering_date FROM stg_submissions s LEFT JOIN shep_submissions r ON nullif(regexp_replace(r.submission_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') = s.submission_id WHERE s.gathering_date IS NULL
