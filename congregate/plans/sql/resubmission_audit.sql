-- Reference SQL (DuckDB) for the resubmission_audit job, over the landed tables registered as views.
-- Latest-submission-wins against the union of re-submissions.
WITH grp AS (SELECT village_id, gathering_date, count(*) OVER (PARTITION BY village_id, gathering_date) AS submissions, submission_id AS latest FROM usable
  QUALIFY row_number() OVER (PARTITION BY village_id, gathering_date ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1 AND submissions >= 2),
lines AS (SELECT u.village_id, u.gathering_date, l.submission_id, l.person_local_id FROM stg_log l JOIN usable u ON u.submission_id = l.submission_id WHERE l.attended_flag)
SELECT g.village_id, g.gathering_date, CAST(g.submissions AS BIGINT) AS submissions,
  CAST(count(DISTINCT li.person_local_id) FILTER (WHERE li.submission_id = g.latest) AS BIGINT) AS latest_count,
  CAST(count(DISTINCT li.person_local_id) AS BIGINT) AS union_count,
  CAST(count(DISTINCT li.person_local_id) - count(DISTINCT li.person_local_id) FILTER (WHERE li.submission_id = g.latest) AS BIGINT) AS lost
FROM grp g LEFT JOIN lines li ON li.village_id = g.village_id AND li.gathering_date = g.gathering_date
GROUP BY g.village_id, g.gathering_date, g.submissions
