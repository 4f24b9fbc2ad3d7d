-- Reference SQL (DuckDB) for the best_link_per_person job, over the landed tables registered as views.
-- Each linked person's best user.
SELECT * FROM best
