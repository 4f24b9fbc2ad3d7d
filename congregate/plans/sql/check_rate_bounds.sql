-- Reference SQL (DuckDB) for the check_rate_bounds job, over the landed tables registered as views.
-- Gatherings with inconsistent counts.
SELECT gathering_key, village_id, gathering_date, attendee_count, eligible_count, attendance_rate FROM gathering_facts WHERE attendee_count > eligible_count OR (eligible_count = 0 AND attendee_count > 0) OR attendance_rate > 1
