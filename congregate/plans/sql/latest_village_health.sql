-- Reference SQL (DuckDB) for the latest_village_health job, over the landed tables registered as views.
-- Latest gathering per village, lowest rate first.
SELECT village_id, gathering_date, attendee_count, eligible_count, round(attendance_rate, 3) AS attendance_rate FROM trends WHERE is_latest ORDER BY attendance_rate ASC NULLS FIRST, village_id, gathering_date
