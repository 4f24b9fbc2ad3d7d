-- Reference SQL (DuckDB) for the latest_contact_per_person job, over the landed tables registered as views.
-- Each person's current primary email, phone and address.
SELECT * FROM contacts
