"""Identity: one record per person across two systems that share no key.

Inputs are *current* rows (each record once, as its newest landing):

* ``persons``  - staged primary-system people;
* ``emails``, ``phones``, ``addresses``, ``field_data`` - their details;
* ``users``    - staged secondary-system users;
* ``campuses``, ``locations``, ``definitions`` - small fixed reference tables.

Links are made by an email pass, then a name pass for whoever is left.  Name
pairs grow as the product of how common a name is on each side, so the name
join is salted by key frequency, grades namesakes of one campus and site together
(:func:`congregate.operators.joins.folded_pair_join`) and never caps or samples pairs.  Whoever needs only the best user of each person
gets it from users folded by name and campus (:func:`best_links`), without pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from congregate.functions.keys import digits_key, normalise
from congregate.operators.joins import ROWS_PER_SALT, containing, folded_pair_join, salted_pair_join, split_list, unfold_pairs
from congregate.operators.rows import greatest_per_key

# Campus name to location name pairs (lower case) accepted besides equal names.
DEFAULT_CAMPUS_ALIASES = (("salt lake", "salt lake city"),)

# Custom-field slug to output column, in output order; the 22 listed fields.
CUSTOM_FIELD_COLUMNS = (
    ("baptized", "is_baptized"),
    ("baptism_date", "baptism_date"),
    ("baptism_details", "baptism_details"),
    ("network_baptism_site", "baptism_site"),
    ("school_year", "school_year"),
    ("demographic", "demographic"),
    ("major", "major"),
    ("employment", "employment"),
    ("vocation", "vocation"),
    ("ownership_start_date", "ownership_start_date"),
    ("ownership_end_date", "ownership_end_date"),
    ("village_leaders", "village_leaders"),
    ("huddle_leader", "huddle_leader"),
    ("serving", "serving"),
    ("skills_interests", "skills_interests"),
    ("send_trips", "send_trips"),
    ("affinity_group", "affinity_group"),
    ("1_apest_result", "apest_result_1"),
    ("2_apest_result", "apest_result_2"),
    ("discipleship_type", "discipleship_type"),
    ("staff_role", "staff_role"),
    ("archived_campus", "archived_campus"),
)

METHOD_RANK = {"email": 0, "name": 1}
CONFIDENCE_RANK = {"exact": 0, "likely": 1, "ambiguous": 2}


def campus_dimension(
    campuses: DataFrame, locations: DataFrame, aliases: Sequence[tuple[str, str]] = DEFAULT_CAMPUS_ALIASES
) -> DataFrame:
    """Each campus with the location id whose name equals its name ignoring case (no trimming), or an alias.

    A campus with no match keeps one row with a NULL location; two matching
    locations give two rows; unmatched locations give none.  The OR of "equal
    name" and "alias pair" is rewritten as an equi-join on every accepted key.
    """
    name = F.lower(F.col("campus_name"))
    alias_targets = [F.when(name == F.lit(a), F.lit(b)) for a, b in aliases]
    accepted = F.array_distinct(F.filter(F.array(name, *alias_targets), lambda k: k.isNotNull()))
    campus_keys = campuses.select("pco_campus_id", F.explode(accepted).alias("_key"))
    location_keys = locations.select(
        F.lower(F.col("location_name")).alias("_key"), "es_location_id"
    )
    matches = (
        campus_keys.join(location_keys, "_key", "inner")
        .select("pco_campus_id", "es_location_id")
        .distinct()
    )
    return campuses.select("pco_campus_id", "campus_name", "city", "state").join(
        matches, "pco_campus_id", "left"
    )


def person_custom_fields(
    field_data: DataFrame, definitions: DataFrame, columns: Sequence[tuple[str, str]] = CUSTOM_FIELD_COLUMNS
) -> DataFrame:
    """One wide row per person over the listed slugs; repeated values resolve to the greatest string."""
    defs = definitions.select("pco_field_definition_id", "slug")
    joined = field_data.select("pco_person_id", "pco_field_definition_id", "field_value").join(
        defs, "pco_field_definition_id", "inner"
    )
    aggs = [F.max(F.when(F.col("slug") == F.lit(slug), F.col("field_value"))).alias(out) for slug, out in columns]
    return joined.groupBy("pco_person_id").agg(*aggs)


def qualifying_emails(emails: DataFrame) -> DataFrame:
    """Primary, unblocked, non-empty emails with their match key (NULL flags fail)."""
    return (
        emails.filter(F.col("is_primary") & ~F.col("is_blocked"))
        .withColumn("email_key", normalise("email_address"))
        .filter(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    )


def person_match_keys(persons: DataFrame, emails: DataFrame, users: DataFrame) -> DataFrame:
    """Normalised name and email keys for every person (one row per qualifying email) and every user."""
    person_emails = qualifying_emails(emails).select("pco_person_id", "email_key")
    people = persons.select(
        F.lit("pco").alias("source"),
        F.col("pco_person_id").alias("id"),
        normalise("first_name").alias("first_key"),
        normalise("last_name").alias("last_key"),
        F.col("pco_person_id"),
    ).join(person_emails, "pco_person_id", "left")
    user_rows = users.select(
        F.lit("es").alias("source"),
        F.col("es_user_id").alias("id"),
        normalise("first_name").alias("first_key"),
        normalise("last_name").alias("last_key"),
        normalise("username").alias("email_key"),
    )
    return people.select("source", "id", "first_key", "last_key", "email_key").unionByName(user_rows)


def latest_contact_per_person(emails: DataFrame, phones: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each person's newest primary unblocked email, newest primary phone and newest primary address.

    Newest is the greatest ``updated_at``, ties to the greatest record id as text.
    The three picks are stacked and folded by person in one aggregation instead
    of two full outer joins.
    """
    email = greatest_per_key(
        emails.filter(F.col("is_primary") & ~F.col("is_blocked")).select(
            "pco_person_id", "updated_at", "pco_email_id", "email_address"
        ),
        ["pco_person_id"],
        ["updated_at", "pco_email_id"],
    ).select("pco_person_id", "email_address")
    phone = greatest_per_key(
        phones.filter(F.col("is_primary")).select(
            "pco_person_id", "updated_at", "pco_phone_id", "phone_number", F.col("carrier").alias("phone_carrier")
        ),
        ["pco_person_id"],
        ["updated_at", "pco_phone_id"],
    ).select("pco_person_id", "phone_number", "phone_carrier")
    address = greatest_per_key(
        addresses.filter(F.col("is_primary")).select(
            "pco_person_id",
            "updated_at",
            "pco_address_id",
            F.col("street_line_1").alias("street"),
            "city",
            "state",
            "zip",
            F.col("country_name").alias("country"),
        ),
        ["pco_person_id"],
        ["updated_at", "pco_address_id"],
    ).drop("updated_at", "pco_address_id")
    stacked = email.unionByName(phone, allowMissingColumns=True).unionByName(address, allowMissingColumns=True)
    value_columns = ["email_address", "phone_number", "phone_carrier", "street", "city", "state", "zip", "country"]
    return stacked.groupBy("pco_person_id").agg(
        *[F.max(c).alias(c) for c in value_columns]
    )


NAME = ["first_key", "last_key"]


def _person_keys(persons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return persons.select(
        *by, "pco_person_id", "pco_campus_id", normalise("first_name").alias("first_key"), normalise("last_name").alias("last_key")
    )


def _user_keys(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return users.select(
        *by,
        "es_user_id",
        "site",
        normalise("first_name").alias("first_key"),
        normalise("last_name").alias("last_key"),
        normalise("username").alias("email_key"),
    )


def _person_emails(persons: DataFrame, emails: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Qualifying emails of persons that exist."""
    person = [*by, "pco_person_id"]
    return qualifying_emails(emails).select(*person, "email_key").distinct().join(persons.select(*person), person, "left_semi")


def _for_name_pass(
    people: DataFrame, accounts: DataFrame, person_emails: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Persons and users without an email link."""
    person, email = [*by, "pco_person_id"], [*by, "email_key"]
    linked = person_emails.join(accounts.select(*email), email, "left_semi")
    return (
        people.join(linked.select(*person), person, "left_anti"),
        accounts.join(person_emails.select(*email), email, "left_anti"),
    )


def _name_counts(people: DataFrame, accounts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How many persons and how many users bear each name found on both sides."""
    name = [*by, *NAME]
    return (
        people.groupBy(*name).agg(F.count(F.lit(1)).alias("pco_count"))
        .join(accounts.groupBy(*name).agg(F.count(F.lit(1)).alias("es_count")), name, "inner")
    )


def _name_confidence() -> Column:
    unique_pco, unique_es = F.col("pco_count") == 1, F.col("es_count") == 1
    return (
        F.when(unique_pco & unique_es, F.lit("exact"))
        .when(unique_pco | unique_es, F.when(F.col("campus_match"), "exact").otherwise("likely"))
        .otherwise(F.when(F.col("campus_match"), "likely").otherwise("ambiguous"))
    )


def person_links(
    persons: DataFrame,
    emails: DataFrame,
    users: DataFrame,
    campus_dim: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
    site_match: str = "substring",
) -> DataFrame:
    """Candidate person-user links with method, confidence, campus flag and name frequencies.

    The campus flag asks whether the user's site text contains the person's
    location id: as a substring by default (so site ``170`` contains ``70``), or
    with ``site_match="token"`` as one whole comma-separated item.
    """
    return unfold_pairs(folded_links(persons, emails, users, campus_dim, rows_per_salt, site_match))


def folded_links(
    persons: DataFrame,
    emails: DataFrame,
    users: DataFrame,
    campus_dim: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
    site_match: str = "substring",
) -> DataFrame:
    """The links of :func:`person_links`, with lists of persons and users who are all linked alike.

    Links by a common name grow with the square of the people, these lists hardly faster than the people.
    """
    people, accounts = _person_keys(persons), _user_keys(users)
    person_emails = _person_emails(persons, emails)
    # A user has one username, so no pair shares two emails and pairs need not be made distinct.
    by_email = accounts.filter(F.col("email_key").isNotNull()).select("es_user_id", "email_key").distinct()
    email_links = folded_pair_join(person_emails, by_email, ["email_key"], "pco_person_id", "es_user_id", rows_per_salt).select(
        "pco_person_id",
        "es_user_id",
        F.lit("email").alias("match_method"),
        F.lit("exact").alias("match_confidence"),
        F.lit(None).cast("boolean").alias("campus_match"),
        F.lit(None).cast("bigint").alias("pco_count"),
        F.lit(None).cast("bigint").alias("es_count"),
    )
    name_links = _name_links(people, accounts, person_emails, campus_dim, rows_per_salt, site_match)
    return email_links.unionByName(name_links.drop(*NAME))


def _name_links(
    people: DataFrame,
    accounts: DataFrame,
    person_emails: DataFrame,
    campus_dim: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
    site_match: str = "substring",
) -> DataFrame:
    """Links by name, folded: namesakes of one campus and users of one site share their grade and are listed together.

    Frequencies count everyone, and each person brings its campus's locations along.
    """
    left, right = _for_name_pass(people, accounts, person_emails)
    locations = (
        campus_dim.filter(F.col("es_location_id").isNotNull())
        .groupBy("pco_campus_id")
        .agg(F.sort_array(F.collect_set("es_location_id")).alias("locations"))
    )
    left = left.join(_name_counts(people, accounts), NAME, "inner").join(locations, "pco_campus_id", "left").drop("pco_campus_id")
    folded = folded_pair_join(left, right.drop("email_key"), NAME, "pco_person_id", "es_user_id", rows_per_salt)
    sites = split_list(F.col("site"))

    def contains(loc: Column) -> Column:
        return F.array_contains(sites, loc) if site_match == "token" else F.col("site").contains(loc)

    return folded.withColumn("campus_match", F.coalesce(F.exists(F.col("locations"), contains), F.lit(False))).select(
        *NAME,
        "pco_person_id",
        "es_user_id",
        F.lit("name").alias("match_method"),
        _name_confidence().alias("match_confidence"),
        "campus_match",
        "pco_count",
        "es_count",
    )


def best_links(
    persons: DataFrame, emails: DataFrame, users: DataFrame, campus_dim: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """What :func:`best_link_per_person` picks from all links, without forming them.

    All links of one name share its frequencies, so a user at the person's campus always ranks before
    one elsewhere.  It is enough to know the greatest user id per name and per name and campus.

    With columns ``by`` on all three tables, rows are linked within equal values of these only.
    """
    name = [*by, *NAME]
    people, accounts = _person_keys(persons, by), _user_keys(users, by)
    person_emails = _person_emails(persons, emails, by)
    by_email = (
        person_emails.join(accounts.groupBy(*by, "email_key").agg(F.max("es_user_id").alias("user")), [*by, "email_key"], "inner")
        .groupBy(*by, "pco_person_id")
        .agg(F.max("user").alias("es_user_id"))
        .select(
            *by,
            "pco_person_id",
            "es_user_id",
            F.lit("email").alias("match_method"),
            F.lit("exact").alias("match_confidence"),
            F.lit(None).cast("boolean").alias("campus_match"),
        )
    )
    left, right = _for_name_pass(people, accounts, person_emails, by)
    anywhere = right.groupBy(*name).agg(F.max("es_user_id").alias("any_user"))
    places = campus_dim.filter(F.col("es_location_id").isNotNull()).select("pco_campus_id", "es_location_id")
    site_campus = containing(accounts, "site", places, "es_location_id").join(places, "es_location_id").select("site", "pco_campus_id").distinct()
    at_campus = (
        right.groupBy(*name, "site").agg(F.max("es_user_id").alias("user"))
        .join(site_campus, "site", "inner")
        .groupBy(*name, "pco_campus_id")
        .agg(F.max("user").alias("campus_user"))
    )
    by_name = (
        left.join(anywhere.join(_name_counts(people, accounts, by), name, "inner"), name, "inner")
        .join(at_campus, [*name, "pco_campus_id"], "left")
        .withColumn("campus_match", F.col("campus_user").isNotNull())
        .select(
            *by,
            "pco_person_id",
            F.coalesce("campus_user", "any_user").alias("es_user_id"),
            F.lit("name").alias("match_method"),
            _name_confidence().alias("match_confidence"),
            "campus_match",
        )
    )
    return by_email.unionByName(by_name)


def unlinked_users(persons: DataFrame, emails: DataFrame, users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Users that :func:`person_links` links to nobody (within equal values of ``by``)."""
    name, user = [*by, *NAME], [*by, "es_user_id"]
    left, right = _for_name_pass(_person_keys(persons, by), _user_keys(users, by), _person_emails(persons, emails, by), by)
    alone = right.join(left.select(*name), name, "left_anti")
    return users.join(alone.select(*user), user, "left_semi")


def _rank(column: str, ranks: dict[str, int]) -> Column:
    expr = F.lit(len(ranks))
    for value, rank in sorted(ranks.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col(column) == F.lit(value), F.lit(rank)).otherwise(expr)
    return expr


def best_link_per_person(links: DataFrame) -> DataFrame:
    """Each linked person's single best user: email before name, exact > likely > ambiguous,
    campus match first, then the greatest user id as text."""
    order = [
        -_rank("match_method", METHOD_RANK),
        -_rank("match_confidence", CONFIDENCE_RANK),
        F.coalesce(F.col("campus_match"), F.lit(False)),
        F.col("es_user_id"),
    ]
    return greatest_per_key(
        links.select("pco_person_id", "es_user_id", "match_method", "match_confidence", "campus_match"),
        ["pco_person_id"],
        order,
    )


def person_dimension(
    persons: DataFrame,
    best: DataFrame,
    unlinked: DataFrame,
    contacts: DataFrame,
    custom_fields: DataFrame,
) -> DataFrame:
    """Every person with contacts and best match, plus the users linked to nobody."""
    best = best.select("pco_person_id", "es_user_id", "match_method", "match_confidence")
    pco = (
        persons.select("pco_person_id", "first_name", "last_name", "full_name", "pco_campus_id")
        .join(best, "pco_person_id", "left")
        .join(contacts.select("pco_person_id", F.col("email_address").alias("email")), "pco_person_id", "left")
        .join(custom_fields.select("pco_person_id", "baptism_site"), "pco_person_id", "left")
        .withColumn("primary_source", F.lit("pco"))
    )
    es_only = unlinked.select(
        F.lit("es_only").alias("primary_source"),
        F.lit(None).cast("string").alias("pco_person_id"),
        "es_user_id",
        F.lit(None).cast("string").alias("match_method"),
        F.lit(None).cast("string").alias("match_confidence"),
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.col("username").alias("email"),
        F.lit(None).cast("string").alias("pco_campus_id"),
        F.lit(None).cast("string").alias("baptism_site"),
    )
    return pco.select(*es_only.columns).unionByName(es_only)


def find_person(people: DataFrame, first: str, last: str) -> DataFrame:
    """Unified people whose first and last names equal the arguments, ignoring case and padding."""
    want_first = normalise(F.lit(first))
    want_last = normalise(F.lit(last))
    return people.filter(
        (normalise("first_name") == want_first) & (normalise("last_name") == want_last)
    ).select("primary_source", "pco_person_id", "es_user_id", "first_name", "last_name", "email", "match_confidence")


def ambiguous_links(persons: DataFrame, emails: DataFrame, users: DataFrame, campus_dim: DataFrame) -> DataFrame:
    """Ambiguous name links with both name frequencies, most expensive names first.

    The other links are left out before any pair is formed.
    """
    people, accounts = _person_keys(persons), _user_keys(users)
    folded = _name_links(people, accounts, _person_emails(persons, emails), campus_dim).filter(F.col("match_confidence") == "ambiguous")
    return (
        unfold_pairs(folded)
        .select("pco_person_id", "es_user_id", "first_key", "last_key", "pco_count", "es_count")
        .orderBy(
            (F.col("pco_count") * F.col("es_count")).desc(),
            "last_key",
            "first_key",
            "pco_person_id",
            "es_user_id",
        )
    )


def match_coverage(people: DataFrame) -> DataFrame:
    """Unified people per source, match method and confidence (NULL groups included)."""
    return people.groupBy("primary_source", "match_method", "match_confidence").agg(
        F.count(F.lit(1)).alias("people")
    )


def _one_deletions(s: Column) -> Column:
    """The string itself and every string with one character (code point) removed."""
    dels = F.transform(
        F.sequence(F.lit(1), F.length(s)),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))),
    )
    return F.array_union(F.array(s), dels)


def fuzzy_name_candidates(persons: DataFrame, users: DataFrame) -> DataFrame:
    """Person-user pairs with the same last name and first names exactly one edit apart.

    Blocking uses the one-deletion neighbourhood of each *distinct* first name
    (two names are within one edit only if their neighbourhoods meet), so the
    candidate join works on distinct name strings, not on all people sharing a
    surname.  Matched name triples are then expanded back to people and users.
    """
    p = persons.select(
        "pco_person_id", normalise("first_name").alias("pco_first_key"), normalise("last_name").alias("last_key")
    ).filter((F.col("last_key") != "") & (F.col("pco_first_key") != ""))
    u = users.select(
        "es_user_id", normalise("first_name").alias("es_first_key"), normalise("last_name").alias("last_key")
    ).filter((F.col("last_key") != "") & (F.col("es_first_key") != ""))

    p_names = p.select("last_key", "pco_first_key").distinct()
    u_names = u.select("last_key", "es_first_key").distinct()
    p_var = p_names.select("last_key", "pco_first_key", F.explode(_one_deletions(F.col("pco_first_key"))).alias("_v"))
    u_var = u_names.select("last_key", "es_first_key", F.explode(_one_deletions(F.col("es_first_key"))).alias("_v"))
    triples = (
        p_var.join(u_var, ["last_key", "_v"], "inner")
        .select("last_key", "pco_first_key", "es_first_key")
        .distinct()
        .filter(F.levenshtein("pco_first_key", "es_first_key") == 1)
    )
    people = triples.join(p, ["last_key", "pco_first_key"], "inner")
    return salted_pair_join(people, u, ["last_key", "es_first_key"], "pco_person_id", "es_user_id").select(
        "pco_person_id", "es_user_id", "pco_first_key", "es_first_key", "last_key"
    )


def phone_match_candidates(phones: DataFrame, users: DataFrame) -> DataFrame:
    """Person-user pairs sharing a phone key (digits only, leading 1 of 11 digits dropped, 7+ digits)."""
    person_keys = (
        phones.filter(F.col("pco_person_id").isNotNull())
        .select(
            "pco_person_id",
            F.explode(F.array(digits_key(F.col("phone_number")), digits_key(F.col("phone_e164")))).alias("phone_key"),
        )
        .filter(F.col("phone_key").isNotNull())
        .distinct()
    )
    user_keys = (
        users.select("es_user_id", digits_key(F.col("phone")).alias("phone_key"))
        .filter(F.col("phone_key").isNotNull())
        .distinct()
    )
    return salted_pair_join(person_keys, user_keys, ["phone_key"], "pco_person_id", "es_user_id").select(
        "pco_person_id", "es_user_id", "phone_key"
    )


def name_frequency_top(persons: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalised (first, last) pairs over people and users.

    Counts are exact (a map-side-combined ``groupBy``), which satisfies any error
    bound; the top-k is a bounded per-partition heap (``TakeOrderedAndProject``).
    """
    names = persons.select(normalise("first_name").alias("first_key"), normalise("last_name").alias("last_key"))
    names = names.unionByName(
        users.select(normalise("first_name").alias("first_key"), normalise("last_name").alias("last_key"))
    ).filter(F.col("first_key").isNotNull() & F.col("last_key").isNotNull())
    return (
        names.groupBy("first_key", "last_key")
        .agg(F.count(F.lit(1)).alias("approx_count"))
        .orderBy(F.col("approx_count").desc(), "first_key", "last_key")
        .limit(k)
    )
