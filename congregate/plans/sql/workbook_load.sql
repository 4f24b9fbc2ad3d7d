-- Reference SQL (DuckDB) for the workbook_load job, over the landed tables registered as views.
-- Rows read, kept and dropped per tab.
SELECT 'churches' AS tab, (SELECT count(*) FROM shep_churches) AS rows_read, (SELECT count(*) FROM stg_churches) AS rows_kept, (SELECT count(*) FROM shep_churches) - (SELECT count(*) FROM stg_churches) AS rows_dropped
UNION ALL SELECT 'villages', (SELECT count(*) FROM shep_villages), (SELECT count(*) FROM stg_villages), (SELECT count(*) FROM shep_villages) - (SELECT count(*) FROM stg_villages)
UNION ALL SELECT 'roster', (SELECT count(*) FROM shep_roster), (SELECT count(*) FROM stg_roster), (SELECT count(*) FROM shep_roster) - (SELECT count(*) FROM stg_roster)
UNION ALL SELECT 'submissions', (SELECT count(*) FROM shep_submissions), (SELECT count(*) FROM stg_submissions), (SELECT count(*) FROM shep_submissions) - (SELECT count(*) FROM stg_submissions)
UNION ALL SELECT 'attendance_log', (SELECT count(*) FROM shep_attendance_log), (SELECT count(*) FROM stg_log), (SELECT count(*) FROM shep_attendance_log) - (SELECT count(*) FROM stg_log)
