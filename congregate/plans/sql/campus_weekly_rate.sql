-- Reference SQL (DuckDB) for the campus_weekly_rate job, over the landed tables registered as views.
-- Per church and week: villages, attendees, eligible, rate.
SELECT church_code, week_start, count(DISTINCT village_id) AS villages, CAST(sum(attendee_count) AS BIGINT) AS attendees, CAST(sum(eligible_count) AS BIGINT) AS eligible, CASE WHEN sum(eligible_count) > 0 THEN sum(attendee_count) / sum(eligible_count) END AS rate FROM gathering_facts GROUP BY church_code, week_start
