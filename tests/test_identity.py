"""The identity worked case: invented people and users covering every link grade."""

import pytest
from pyspark.sql import functions as F
from congregate.plans import identity


@pytest.fixture(scope="module")
def inputs(spark):
    # Made-up people, users and emails for the test.
    persons = spark.createDataFrame(
        [
            ("1", "Ada", "Ng", "Ada Ng", "c1"),
            ("2", "Bo", "Li", "Bo Li", "c1"),
            ("3", "Cy", "Om", "Cy Om", "c1"),
            ("4", "Di", "Wu", "Di Wu", "c1"),
            ("6", "Ed", "Fox", "Ed Fox", "c1"),
            ("5", "Di", " Wu ", "Di Wu", "c2"),
        ],
        "pco_person_id string, first_name string, last_name string, full_name string, pco_campus_id string",
    )
    emails = spark.createDataFrame(
        [("e1", "1", "ada@example.org", True, False), ("e2", "2", "bo@example.org", True, True)],
        "pco_email_id string, pco_person_id string, email_address string, is_primary boolean, is_blocked boolean",
    )
    users = spark.createDataFrame(
        [
            ("11", "Adaline", "Ng", "ADA@example.org ", "70"),
            ("12", "bo", "li", None, None),
            ("13", "Cy", "Om", None, "70"),
            ("14", "Cy", "Om", None, "90"),
            ("15", "Di", "Wu", None, "170"),
            ("16", "DI", "WU", None, "90"),
            ("17", "Flo", "Ray", "flo@example.org", None),
        ],
        "es_user_id string, first_name string, last_name string, username string, site string",
    )
    campus_dim = spark.createDataFrame(
        [("c1", "One", None, None, "70"), ("c2", "Two", None, None, None)],
        "pco_campus_id string, campus_name string, city string, state string, es_location_id string",
    )
    return persons, emails, users, campus_dim


@pytest.fixture(scope="module", params=[4096, 1])
def links(request, inputs):
    persons, emails, users, campus_dim = inputs
    return identity.person_links(persons, emails, users, campus_dim, rows_per_salt=request.param)


def test_link_grades(links):
    got = {
        (r["pco_person_id"], r["es_user_id"]): (r["match_method"], r["match_confidence"], r["campus_match"])
        for r in links.collect()
    }
    assert got == {
        ("1", "11"): ("email", "exact", None),
        ("2", "12"): ("name", "exact", False),
        ("3", "13"): ("name", "exact", True),
        ("3", "14"): ("name", "likely", False),
        ("4", "15"): ("name", "likely", True),
        ("4", "16"): ("name", "ambiguous", False),
        ("5", "15"): ("name", "ambiguous", False),
        ("5", "16"): ("name", "ambiguous", False),
    }


def test_name_frequencies_count_everyone(links):
    got = {(r["pco_person_id"], r["es_user_id"]): (r["pco_count"], r["es_count"]) for r in links.collect()}
    assert got[("4", "16")] == (2, 2)
    assert got[("3", "13")] == (1, 2)
    assert got[("1", "11")] == (None, None)


def test_best_link(links):
    best = {r["pco_person_id"]: r["es_user_id"] for r in identity.best_link_per_person(links).collect()}
    assert best == {"1": "11", "2": "12", "3": "13", "4": "15", "5": "16"}


def test_best_links_are_found_without_pairs(inputs, links):
    persons, emails, users, campus_dim = inputs
    folded = identity.best_links(persons, emails, users, campus_dim)
    picked = identity.best_link_per_person(links).select(folded.columns)
    assert sorted(map(str, folded.collect())) == sorted(map(str, picked.collect()))


def test_person_dimension(spark, inputs):
    persons, emails, users, campus_dim = inputs
    contacts = identity.latest_contact_per_person(
        emails.withColumn("updated_at", F.lit(None).cast("timestamp")),
        spark.createDataFrame([], "pco_person_id string, updated_at timestamp, pco_phone_id string, phone_number string, carrier string, is_primary boolean"),
        spark.createDataFrame([], "pco_person_id string, updated_at timestamp, pco_address_id string, street_line_1 string, city string, state string, zip string, country_name string, is_primary boolean"),
    )
    fields = spark.createDataFrame([], "pco_person_id string, baptism_site string")
    best = identity.best_links(persons, emails, users, campus_dim)
    unlinked = identity.unlinked_users(persons, emails, users)
    dim = identity.person_dimension(persons, best, unlinked, contacts, fields).collect()
    assert len(dim) == 7
    assert sorted((r["primary_source"], r["pco_person_id"] or r["es_user_id"]) for r in dim) == [
        ("es_only", "17"), ("pco", "1"), ("pco", "2"), ("pco", "3"), ("pco", "4"), ("pco", "5"), ("pco", "6"),
    ]
    es_only = [r for r in dim if r["primary_source"] == "es_only"][0]
    assert (es_only["full_name"], es_only["email"]) == ("Flo Ray", "flo@example.org")
    ada = [r for r in dim if r["pco_person_id"] == "1"][0]
    assert ada["email"] == "ada@example.org"


def test_campus_dimension_aliases_and_untrimmed_names(spark):
    campuses = spark.createDataFrame(
        [("c1", "Salt Lake", None, None), ("c2", "Dunmere", None, None), ("c3", "Oxbend", None, None), ("c4", None, None, None)],
        "pco_campus_id string, campus_name string, city string, state string",
    )
    locations = spark.createDataFrame(
        [("1", "SALT LAKE CITY"), ("2", "dunmere"), ("3", "Dunmere"), ("4", "Oxbend ")],
        "es_location_id string, location_name string",
    )
    got = sorted((r[0], r[1]) for r in identity.campus_dimension(campuses, locations).select("pco_campus_id", "es_location_id").collect())
    assert got == [("c1", "1"), ("c2", "2"), ("c2", "3"), ("c3", None), ("c4", None)]


def test_fuzzy_candidates_match_brute_force(spark):
    persons = spark.createDataFrame(
        [("1", "Avel", "Stone"), ("2", "Ave", "Stone"), ("3", "Zoë", "Stone"), ("4", "", "Stone"), ("5", "Avel", "")],
        "pco_person_id string, first_name string, last_name string",
    )
    users = spark.createDataFrame(
        [("11", "avell", "stone"), ("12", "Zoe", "STONE"), ("13", "Avel", "Stone"), ("14", "x", "Stone"), ("15", "Aval", "Stone")],
        "es_user_id string, first_name string, last_name string",
    )
    got = {(r[0], r[1]) for r in identity.fuzzy_name_candidates(persons, users).select("pco_person_id", "es_user_id").collect()}

    def edit1(a, b):
        if a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        if abs(len(a) - len(b)) != 1:
            return False
        s, t = (a, b) if len(a) < len(b) else (b, a)
        return any(t[:i] + t[i + 1:] == s for i in range(len(t)))

    want = set()
    for p in persons.collect():
        for u in users.collect():
            pf, pl = p[1].strip().lower(), p[2].strip().lower()
            uf, ul = u[1].strip().lower(), u[2].strip().lower()
            if pl and pl == ul and pf and uf and edit1(pf, uf):
                want.add((p[0], u[0]))
    assert got == want
    assert ("1", "11") in got and ("3", "12") in got and ("2", "13") in got


def test_token_site_match_does_not_match_inside_numbers(inputs):
    persons, emails, users, campus_dim = inputs
    links = identity.person_links(persons, emails, users, campus_dim, site_match="token")
    got = {(r["pco_person_id"], r["es_user_id"]): (r["match_confidence"], r["campus_match"]) for r in links.collect()}
    assert got[("4", "15")] == ("ambiguous", False)
    assert got[("3", "13")] == ("exact", True)


def test_group_membership_like_and_token(spark):
    from congregate.plans import marts

    groups = spark.createDataFrame(
        [("1", "Village A", "7"), ("2", "Village A2", None), ("3", "V_llage B", "8, 7")],
        "es_group_id string, group_name string, sites string",
    )
    campus_dim = spark.createDataFrame([("c7", "Seven", "7")], "pco_campus_id string, campus_name string, es_location_id string")
    users = spark.createDataFrame(
        [("u1", "Village A2, Other"), ("u2", "Village A"), ("u3", "Village B"), ("u4", None)],
        "es_user_id string, current_groups string",
    )
    like = {r[0]: (r[2], r[3]) for r in marts.group_summary(groups, campus_dim, users).collect()}
    assert like == {"1": ("Seven", 2), "2": (None, 1), "3": (None, 1)}
    token = {r[0]: r[3] for r in marts.group_summary(groups, campus_dim, users, mode="token").collect()}
    assert token == {"1": 1, "2": 1, "3": 0}


def test_ambiguous_links_come_with_names_and_counts_in_order(inputs):
    found = identity.ambiguous_links(*inputs)
    assert [tuple(r) for r in found.collect()] == [
        ("4", "16", "di", "wu", 2, 2),
        ("5", "15", "di", "wu", 2, 2),
        ("5", "16", "di", "wu", 2, 2),
    ]
    # Nothing is joined to the pairs once they are formed.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[: plan.index("Generate inline")]


def test_links_by_a_shared_email_are_formed_once_and_spread_over_tasks(spark, inputs):
    # Made-up people and users who all give the same address, some of them under two spellings.
    persons = spark.range(60).selectExpr("string(id) AS pco_person_id", "concat('P', id) AS first_name", "'A' AS last_name", "'c1' AS pco_campus_id")
    emails = spark.range(90).selectExpr(
        "string(id % 60) AS pco_person_id", "if(id < 60, 'all@example.org', ' ALL@example.org ') AS email_address", "true AS is_primary", "false AS is_blocked"
    )
    users = spark.range(40).selectExpr(
        "string(id) AS es_user_id", "concat('U', id) AS first_name", "'B' AS last_name", "if(id < 9, 'All@Example.org', 'all@example.org') AS username", "'70' AS site"
    )
    links = identity.person_links(persons, emails, users, inputs[3], rows_per_salt=5)
    assert links.count() == links.select("pco_person_id", "es_user_id").distinct().count() == 60 * 40
    assert links.select(F.spark_partition_id()).distinct().count() > 4
