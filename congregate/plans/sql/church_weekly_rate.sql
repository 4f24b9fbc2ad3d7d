-- Reference SQL (DuckDB) for the church_weekly_rate job, over the landed tables registered as views.
-- Per church and week: present rows over all rows.
SELECT church_code, CAST(date_trunc('week', gathering_date) AS DATE) AS week_start, count(*) FILTER (WHERE attended) AS present, count(*) AS total, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE attended) / count(*) END AS rate FROM attendance_facts GROUP BY 1, 2
