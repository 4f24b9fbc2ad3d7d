-- Reference SQL (DuckDB) for the quiet_villages job, over the landed tables registered as views.
-- Villages whose last gathering is at least 21 days old.
SELECT DISTINCT village_id, gathering_date AS last_gathering, days_since_village_met FROM trends WHERE is_latest AND days_since_village_met >= 21
