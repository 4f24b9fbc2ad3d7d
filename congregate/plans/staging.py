"""Staging: raw landed rows to typed, conformed rows.

Three policies, one per kind of source:

* **Envelopes** are typed *strictly*.  ``attributes`` and ``relationships`` are
  each parsed once in FAILFAST mode; every leaf is taken as text and then cast, so
  ``10`` and ``"10"`` are the same long, and a value that does not fit its type
  fails the job instead of silently becoming NULL.  An object or array where text
  is expected is NULL.  A missing or null path is NULL.  No row is filtered or
  de-duplicated: a record landed three times is staged three times.
* **Flat exports** are conformed: snake-case names, ``ID`` as text, declared
  longs kept long, everything else text, nothing dropped.
* **Sheet tabs** are typed *leniently* with :mod:`congregate.functions.cells`:
  a cell that does not parse is NULL, never an error; rows with a blank key are
  dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from congregate.functions import cells

_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "ts": T.TimestampType(),
}


@dataclass(frozen=True)
class EnvelopeSpec:
    """How one record type flattens: id column, attribute fields, relationship ids."""

    record_type: str
    id_column: str
    # (attribute key, output column, type name)
    attributes: tuple[tuple[str, str, str], ...]
    # (relationship name, output column)
    relationships: tuple[tuple[str, str], ...] = ()


def _attrs(spec: str) -> tuple[tuple[str, str, str], ...]:
    """Parse ``key[>column][:type]`` items; the column defaults to the key, the type to string."""
    out = []
    for item in spec.split():
        head, _, kind = item.partition(":")
        key, _, column = head.partition(">")
        out.append((key, column or key, kind or "string"))
    return tuple(out)


_STAMPS = "created_at:ts updated_at:ts"

ENVELOPE_SPECS = {
    spec.record_type: spec
    for spec in (
        EnvelopeSpec(
            "Person",
            "pco_person_id",
            _attrs(
                "first_name last_name name>full_name gender membership status birthdate:date grade:long "
                "child>is_child:bool inactivated_at:ts " + _STAMPS
            ),
            (("primary_campus", "pco_campus_id"),),
        ),
        EnvelopeSpec(
            "Email",
            "pco_email_id",
            _attrs("address>email_address primary>is_primary:bool blocked>is_blocked:bool location " + _STAMPS),
            (("person", "pco_person_id"),),
        ),
        EnvelopeSpec(
            "PhoneNumber",
            "pco_phone_id",
            _attrs(
                "number>phone_number e164>phone_e164 national>phone_national international>phone_international "
                "primary>is_primary:bool location carrier country_code " + _STAMPS
            ),
            (("person", "pco_person_id"),),
        ),
        EnvelopeSpec(
            "Address",
            "pco_address_id",
            _attrs(
                "street_line_1 street_line_2 city state zip country_code country_name primary>is_primary:bool "
                "location " + _STAMPS
            ),
            (("person", "pco_person_id"),),
        ),
        EnvelopeSpec(
            "FieldDatum",
            "pco_field_data_id",
            _attrs("value>field_value file_name"),
            (("customizable", "pco_person_id"), ("field_definition", "pco_field_definition_id")),
        ),
        EnvelopeSpec(
            "FieldDefinition",
            "pco_field_definition_id",
            _attrs("name>field_name slug data_type sequence:long tab_id deleted_at"),
        ),
        EnvelopeSpec(
            "Campus",
            "pco_campus_id",
            _attrs(
                "name>campus_name city state country street zip phone_number contact_email_address>contact_email "
                "website time_zone latitude:double longitude:double church_center_enabled:bool " + _STAMPS
            ),
        ),
        EnvelopeSpec(
            "CheckInEvent",
            "pco_check_in_event_id",
            _attrs(
                "name>event_name frequency enable_services_integration:bool pre_select_enabled:bool "
                "location_times_enabled:bool integration_key archived_at:ts " + _STAMPS
            ),
        ),
        EnvelopeSpec(
            "CheckIn",
            "pco_check_in_id",
            _attrs(
                "first_name last_name kind number>check_in_number:long security_code "
                "one_time_guest>is_one_time_guest:bool emergency_contact_name "
                "emergency_contact_phone_number>emergency_contact_phone confirmed_at:ts checked_out_at:ts "
                + _STAMPS
            ),
            (("person", "pco_person_id"), ("event", "pco_event_id"), ("event_period", "pco_event_period_id")),
        ),
        EnvelopeSpec(
            "Headcount",
            "pco_headcount_id",
            _attrs("total:long " + _STAMPS),
            (("attendance_type", "pco_attendance_type_id"), ("event_time", "pco_event_time_id")),
        ),
        EnvelopeSpec(
            "Household",
            "pco_household_id",
            _attrs("name>household_name member_count:long primary_contact_id primary_contact_name " + _STAMPS),
        ),
        EnvelopeSpec(
            "ServiceType",
            "pco_service_type_id",
            _attrs(
                "name>service_type_name frequency sequence:long last_plan_from archived_at:ts deleted_at:ts " + _STAMPS
            ),
        ),
        EnvelopeSpec(
            "Team",
            "pco_service_team_id",
            _attrs(
                "name>team_name rehearsal_team>is_rehearsal_team:bool sequence:long schedule_to default_status "
                "secure_team>is_secure_team:bool assigned_directly:bool archived_at:ts deleted_at:ts " + _STAMPS
            ),
            (("service_type", "pco_service_type_id"),),
        ),
        EnvelopeSpec(
            "Plan",
            "pco_plan_id",
            _attrs(
                "title series_title dates short_dates sort_date:ts last_time_at:ts items_count:long "
                "plan_people_count:long needed_positions_count:long service_time_count:long "
                "rehearsal_time_count:long total_length:long multi_day>is_multi_day:bool public>is_public:bool "
                + _STAMPS
            ),
            (("service_type", "pco_service_type_id"),),
        ),
    )
}

_RELATION = T.StructType([T.StructField("data", T.StructType([T.StructField("id", T.StringType())]))])
_STRICT = {"mode": "FAILFAST"}


def leaf_text(v: Column) -> Column:
    """Text of a JSON leaf: a string's characters, a number's or boolean's JSON text; objects and arrays NULL."""
    text = F.variant_get(v, "$", "string")
    kind = F.schema_of_variant(v)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    # Only text that opens like an object or array can be one, so few values need their kind looked up.
    return F.when(text.startswith("{") | text.startswith("["), F.when(~nested, text)).otherwise(text)


def flatten_envelope(records: DataFrame, spec: EnvelopeSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of one record type, with the columns to ``keep`` as they are.

    Strict: a value that does not fit its type fails the job.
    """
    leaf = {key: T.VariantType() if kind == "string" else T.StringType() for key, _, kind in spec.attributes}
    attr_schema = T.StructType([T.StructField(key, kind) for key, kind in leaf.items()])
    rel_schema = T.StructType([T.StructField(name, _RELATION) for name, _ in spec.relationships])
    parsed = records.select(
        "id",
        "_raw_id",
        "_extracted_at",
        *keep,
        F.from_json("attributes", attr_schema, _STRICT).alias("a"),
        *([F.from_json("relationships", rel_schema, _STRICT).alias("r")] if spec.relationships else []),
    )
    columns = [F.col("id").alias(spec.id_column)]
    for key, column, kind in spec.attributes:
        value = F.col("a").getField(key)
        columns.append((leaf_text(value) if kind == "string" else value.cast(_TYPES[kind])).alias(column))
    for name, column in spec.relationships:
        columns.append(F.col("r").getField(name).getField("data").getField("id").alias(column))
    columns += [F.col("_raw_id").alias("raw_id"), F.col("_extracted_at").alias("extracted_at")]
    return parsed.select(*columns, *keep)


# ---------------------------------------------------------------- flat exports

# (source column, output column); ``ID`` becomes text, longs stay long.
FLAT_COLUMNS = {
    "es_users": (
        ("ID", "es_user_id"),
        ("FirstName", "first_name"),
        ("LastName", "last_name"),
        ("UserName", "username"),
        ("UserType", "user_type"),
        ("Phone", "phone"),
        ("City", "city"),
        ("Site", "site"),
        ("Tags", "tags"),
        ("Demographic", "demographic"),
        ("CurrentGroups", "current_groups"),
        ("Group_Leader", "group_leader"),
        ("LastUpdated", "last_updated"),
    ),
    "es_groups": (
        ("ID", "es_group_id"),
        ("Name", "group_name"),
        ("GroupType", "group_type"),
        ("Description", "description"),
        ("Leader", "leader"),
        ("WeekDay", "weekday"),
        ("Time", "meeting_time"),
        ("Sites", "sites"),
        ("Visibility", "visibility"),
        ("Created", "created"),
        ("LastUpdated", "last_updated"),
    ),
    "es_locations": (
        ("ID", "es_location_id"),
        ("Name", "location_name"),
        ("FullName", "full_name"),
        ("Hidden", "hidden"),
        ("Disabled", "disabled"),
        ("ParentLocations", "parent_locations"),
        ("LastUpdated", "last_updated"),
    ),
    "es_teams": (
        ("ID", "es_team_id"),
        ("Name", "team_name"),
        ("Type", "team_type_name"),
        ("TeamType", "team_type"),
        ("TeamTags", "team_tags"),
        ("Description", "description"),
        ("Leader", "leader"),
        ("WeekDay", "weekday"),
        ("Sites", "sites"),
        ("ParentTeam", "parent_team"),
        ("Visibility", "visibility"),
        ("Disabled", "disabled"),
        ("Created", "created"),
        ("LastUpdated", "last_updated"),
    ),
    "es_courses": (
        ("ID", "es_course_id"),
        ("Name", "course_name"),
        ("Body", "body"),
        ("CourseType", "course_type"),
        ("Tags", "tags"),
        ("Sites", "sites"),
        ("Moderators", "moderators"),
        ("NumberOfModules", "number_of_modules"),
        ("NumberOfTotalModules", "number_of_total_modules"),
        ("NumberOfOptionalModules", "number_of_optional_modules"),
        ("NumberOfEnrollments", "number_of_enrollments"),
        ("CourseVisibility", "course_visibility"),
        ("Disabled", "disabled"),
        ("StartDate", "start_date"),
        ("LastUpdated", "last_updated"),
    ),
    "es_events": (
        ("ID", "es_event_id"),
        ("Name", "event_name"),
        ("Date", "event_date"),
        ("StartTime", "start_time"),
        ("Tags", "tags"),
        ("Sites", "sites"),
        ("Address", "address"),
        ("EventLeaders", "event_leaders"),
        ("Attendance", "attendance"),
        ("AttendenceCounts", "attendance_counts"),
        ("RosterSize", "roster_size"),
        ("RosterPercent", "roster_percent"),
        ("Visibility", "visibility"),
        ("Created", "created"),
        ("LastUpdated", "last_updated"),
    ),
}


def conform_export(df: DataFrame, source: str, keep: Sequence[str] = ()) -> DataFrame:
    """Snake-case staging rows of one export: ``ID`` as decimal text, no row dropped, the columns to ``keep`` as they are."""
    columns = []
    for src, out in FLAT_COLUMNS[source]:
        c = F.col(src)
        columns.append((c.cast("string") if src == "ID" else c).alias(out))
    columns += [F.col("_raw_id").alias("raw_id"), F.col("_extracted_at").alias("extracted_at")]
    return df.select(*columns, *keep)


# ---------------------------------------------------------------- sheet tabs

# (source column, output column, cell kind); the tab's key columns come first.
SHEET_SPECS = {
    "shep_churches": (
        ("church_code",),
        (
            ("church_code", "church_code", "string"),
            ("church_name", "church_name", "string"),
            ("church_sk", "church_sk", "int"),
            ("workbook_id", "workbook_id", "string"),
            ("form_id", "form_id", "string"),
            ("church_email", "church_email", "string"),
            ("school_year_start_date", "school_year_start_date", "date"),
            ("last_response_at", "last_response_at", "timestamp"),
            ("status", "status", "lower"),
            ("created_at", "created_at", "timestamp"),
        ),
    ),
    "shep_villages": (
        ("village_id",),
        (
            ("village_id", "village_id", "string"),
            ("church_code", "church_code", "string"),
            ("village_name", "village_name", "string"),
            ("tab_name", "tab_name", "string"),
            ("leader_names", "leader_names", "string"),
            ("status", "status", "lower"),
            ("created_at", "created_date", "date"),
            ("academic_year", "academic_year", "string"),
        ),
    ),
    "shep_roster": (
        ("person_local_id",),
        (
            ("village_id", "village_id", "string"),
            ("person_local_id", "person_local_id", "string"),
            ("display_name", "display_name", "string"),
            ("choice_label", "choice_label", "string"),
            ("completeness", "name_completeness", "lower"),
            ("first_seen_at", "first_seen_date", "date"),
            ("retired_at", "retired_date", "date"),
            ("superseded_by", "superseded_by", "string"),
        ),
    ),
    "shep_submissions": (
        ("submission_id",),
        (
            ("submission_id", "submission_id", "string"),
            ("church_code", "church_code", "string"),
            ("village_id", "village_id", "string"),
            ("gathering_date", "gathering_date", "date"),
            ("gathering_type", "gathering_type", "string"),
            ("activity_label", "activity_label", "string"),
            ("guest_count", "guest_count", "int"),
            ("attendee_count", "reported_attendee_count", "int"),
            ("submitted_by", "submitted_by", "lower"),
            ("submitted_at", "submitted_at", "timestamp"),
            ("processed_at", "processed_at", "timestamp"),
            ("status", "status", "lower"),
        ),
    ),
    "shep_attendance_log": (
        ("submission_id", "person_local_id"),
        (
            ("submission_id", "submission_id", "string"),
            ("village_id", "village_id", "string"),
            ("person_local_id", "person_local_id", "string"),
            ("person_name", "person_name_at_submission", "string"),
            ("attended_flag", "attended_flag", "flag"),
            ("loaded_at", "loaded_at", "timestamp"),
        ),
    ),
}

SHEET_TAB_NAMES = {
    "shep_churches": "churches",
    "shep_villages": "villages",
    "shep_roster": "roster",
    "shep_submissions": "submissions",
    "shep_attendance_log": "attendance_log",
}


def keys_present(tab: str) -> Column:
    """True when none of the tab's key cells is blank."""
    keys, _ = SHEET_SPECS[tab]
    cond = F.lit(True)
    for key in keys:
        cond = cond & ~cells.is_blank(key)
    return cond


def clean_sheet(raw: DataFrame, tab: str, zone: str = cells.DEFAULT_ZONE, keep_line: bool = False) -> DataFrame:
    """Type a whole tab leniently and drop rows with a blank key.

    Cells are trimmed once, in a first projection that also drops blank keys;
    the typing rules then work on the trimmed text.
    """
    keys, columns = SHEET_SPECS[tab]
    sources = list(dict.fromkeys(src for src, _, _ in columns))
    extra = ["_line"] if keep_line else []
    trimmed = raw.select(*[cells.text(c).alias(c) for c in sources], *extra)
    kept = trimmed.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    return kept.select(*[cells.typed(kind, F.col(src), zone).alias(out) for src, out, kind in columns], *extra)


def rejected_cells(raw: DataFrame, tab: str) -> DataFrame:
    """Cells of a tab that are filled in but can't be read as their column's type, with the number of lines holding each.

    A flag that isn't a number counts as false in the typed tab, and is listed here all the same.  Lines
    with a blank key are left out, as the typed tab has no such line.
    """
    keys, columns = SHEET_SPECS[tab]
    checked = {src: "int" if kind == "flag" else kind for src, _, kind in columns if kind not in ("string", "lower")}
    trimmed = raw.filter(keys_present(tab)).select(*[cells.text(c).alias(c) for c in dict.fromkeys([*keys, *checked])])
    found = [
        F.when(F.col(src).isNotNull() & cells.typed(kind, F.col(src)).isNull(), F.struct(F.lit(src).alias("column_name"), F.col(src).alias("cell")))
        for src, kind in checked.items()
    ]
    rejected = trimmed.select(F.concat_ws("|", *keys).alias("line_key"), F.inline(F.array_compact(F.array(*found))))
    return (
        rejected.groupBy("line_key", "column_name", "cell")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit(SHEET_TAB_NAMES[tab]).alias("tab"), "line_key", "column_name", "cell", "lines")
    )
