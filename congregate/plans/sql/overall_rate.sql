-- Reference SQL (DuckDB) for the overall_rate job, over the landed tables registered as views.
-- Share of member-gathering rows that are present.
SELECT count(*) AS rows, count(*) FILTER (WHERE attended) AS present, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE attended) / count(*) END AS rate FROM attendance_facts
