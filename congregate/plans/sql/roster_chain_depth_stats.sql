-- Reference SQL (DuckDB) for the roster_chain_depth_stats job, over the landed tables registered as views.
-- Chain lengths, superseded and unresolved rows per village.
SELECT village_id, count(*) AS rows, count(*) FILTER (WHERE superseded_by IS NOT NULL) AS superseded, max(hops) AS max_hops, count(*) FILTER (WHERE superseded_by IS NOT NULL AND is_current) AS unresolved FROM chains GROUP BY village_id
