-- Reference SQL (DuckDB) for the check_within_window job, over the landed tables registered as views.
-- Attendance with no window or outside it.
SELECT r.village_id, r.gathering_date, r.person_local_id, w.window_start, w.window_end FROM resolved r LEFT JOIN windows w ON w.person_local_id = r.person_local_id WHERE w.person_local_id IS NULL OR r.gathering_date < w.window_start OR (w.window_end IS NOT NULL AND r.gathering_date > w.window_end)
