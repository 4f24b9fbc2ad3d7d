import pytest
from pyspark.sql import functions as F

from congregate.plans.staging import ENVELOPE_SPECS, flatten_envelope
from congregate.sources.landing import ENVELOPE_SCHEMA


def _records(spark, rows):
    full = [
        (f"r{i}", rid, rtype, attrs, rels, None, "{}", 1)
        for i, (rid, rtype, attrs, rels) in enumerate(rows)
    ]
    return spark.createDataFrame(full, ENVELOPE_SCHEMA)


def test_field_values_keep_json_text_and_drop_nested(spark):
    rows = [
        ("1", "FieldDatum", '{"value":"Stone","file_name":null}', '{"customizable":{"data":{"id":"7"}}}'),
        ("2", "FieldDatum", '{"value":1.50}', '{"customizable":{"data":null}}'),
        ("3", "FieldDatum", '{"value":true}', "{}"),
        ("4", "FieldDatum", '{"value":{"a":1}}', "{}"),
        ("5", "FieldDatum", '{"value":[1]}', "{}"),
        ("6", "FieldDatum", "{}", "{}"),
    ]
    out = flatten_envelope(_records(spark, rows), ENVELOPE_SPECS["FieldDatum"]).orderBy("pco_field_data_id").collect()
    assert [r["field_value"] for r in out] == ["Stone", "1.5", "true", None, None, None]
    assert [r["pco_person_id"] for r in out] == ["7", None, None, None, None, None]


def test_strict_typing_fails_the_job(spark):
    # A made-up record whose grade is not a number.
    rows = [("1", "Person", '{"first_name":"A","grade":"tenth"}', "{}")]
    with pytest.raises(Exception):
        flatten_envelope(_records(spark, rows), ENVELOPE_SPECS["Person"]).collect()


def test_relationship_ids_and_times(spark):
    rows = [
        ("9", "Person", '{"first_name":"Ada ","created_at":"2022-06-06T00:00:00Z","birthdate":"1985-05-29"}',
         '{"primary_campus":{"data":{"type":"Campus","id":"28104"}}}'),
    ]
    r = flatten_envelope(_records(spark, rows), ENVELOPE_SPECS["Person"]).select(
        "first_name", "pco_campus_id", F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("c"), "birthdate"
    ).first()
    assert (r["first_name"], r["pco_campus_id"], r["c"], str(r["birthdate"])) == ("Ada ", "28104", "2022-06-06 00:00", "1985-05-29")
