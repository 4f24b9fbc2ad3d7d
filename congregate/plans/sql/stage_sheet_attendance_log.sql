-- Reference SQL (DuckDB) for the stage_sheet_attendance_log job, over the landed tables registered as views.
-- The tab typed leniently, blank keys dropped.
SELECT * FROM stg_log
