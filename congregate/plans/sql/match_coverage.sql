-- Reference SQL (DuckDB) for the match_coverage job, over the landed tables registered as views.
-- People per source, method and confidence.
SELECT primary_source, match_method, match_confidence, count(*) AS people FROM person_dim GROUP BY ALL
