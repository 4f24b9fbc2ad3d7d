"""Readers for landed raw data, each with a declared schema.

Three shapes of raw data land in the warehouse:

* **envelopes**: JSON:API records from the primary people system, one row per
  landed record with its ``attributes`` and ``relationships`` kept as JSON text
  and the loader's row id, sync time, meta and generation;
* **flat exports**: the secondary system's tables with Pascal-case columns;
* **sheet tabs**: the attendance workbook, every cell text exactly as typed.

No schema is ever inferred: inference costs a pass over the data and silently
changes types when one file differs.  Tables are addressed as ``<root>/<name>``
with a format suffix, so one landing folder can hold Parquet, JSON or CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("_raw_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("relationships", T.StringType()),
        T.StructField("_extracted_at", T.TimestampType()),
        T.StructField("_meta", T.StringType()),
        T.StructField("_generation_id", T.LongType()),
    ]
)

# Landed envelope tables of the primary system and the record types each holds.
ENVELOPE_TABLES = {
    "pco_reference": ("Campus", "FieldDefinition", "CheckInEvent"),
    "pco_people": ("Person",),
    "pco_person_details": ("Email", "PhoneNumber", "Address", "FieldDatum"),
    "pco_checkin_records": ("CheckIn", "Headcount"),
    "pco_services": ("ServiceType", "Team", "Plan", "Household"),
}


def _flat(columns: str) -> T.StructType:
    fields = []
    for item in columns.split():
        name, _, kind = item.partition(":")
        dtype = {"long": T.LongType(), "ts": T.TimestampType()}.get(kind, T.StringType())
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


# Secondary-system exports: Pascal-case columns as exported; ``ID`` and the few
# declared counts are longs, everything else is text.
FLAT_SCHEMAS = {
    "es_users": _flat(
        "_raw_id ID:long FirstName LastName UserName UserType:long Phone City State_Province Country "
        "Address_Line_1 Address_Line_2 Zip_Postal_Code Site Tags Demographic Belief_Status Relational_Status "
        "Marital_Status Discipleship_Context Discipleship_Generation CurrentGroups CurrentTeams Group_ID "
        "Group_Leader Last_Village_Activity Last_Discipleship_Activity LastUpdated _extracted_at:ts"
    ),
    "es_groups": _flat(
        "_raw_id ID:long Name GroupType GroupTags Description Leader Leader_in_Training Address WeekDay Time "
        "Sites Emails ParentGroup LeadershipGroups Visibility:long UserTypeDefault DisplayOnHomeScreen "
        "DisableRegistrations DisableAutomations Created LastUpdated _extracted_at:ts"
    ),
    "es_locations": _flat(
        "_raw_id ID:long Name FullName Address Color Hidden Disabled Restricted ParentLocations LastUpdated "
        "_extracted_at:ts"
    ),
    # Teams, courses and events in one table; ``Export`` tells them apart.
    "es_activities": _flat(
        "_raw_id Export ID:long Name Type TeamType TeamTags Tags Description Leader Address WeekDay Sites ParentTeam "
        "Visibility:long UserTypeDefault Disabled DisableReports DisableAutomations DisableRegistrations "
        "DisplayOnHomeScreen SignUpButtonText Created LastUpdated Body CourseType Moderators NumberOfModules:long "
        "NumberOfTotalModules:long NumberOfOptionalModules:long NumberOfEnrollments:long CourseVisibility:long "
        "SequenceModules HidePreview DisableAutoComplete DisableCourseNotifications HighlightCourseOnHomePage "
        "StartDate Date StartTime EventLeaders Attendance AttendenceCounts RosterSize RosterPercent ExternalLink "
        "LinkDescription IncludeEventTimeInDisplay _extracted_at:ts"
    ),
}

# Exports landed together in one table: name to that table and its ``Export`` value.
SHARED_EXPORTS = {
    "es_teams": ("es_activities", "Team"),
    "es_courses": ("es_activities", "Course"),
    "es_events": ("es_activities", "Event"),
}

# Workbook tabs: every column is text, bound in this order under one header row.
SHEET_COLUMNS = {
    "shep_churches": (
        "church_code church_name church_sk workbook_id form_id form_url church_email church_pastor_email "
        "church_manager_email school_year_start_date template_version last_response_at status created_at"
    ).split(),
    "shep_villages": (
        "village_id church_code village_name tab_name leader_names page_item_id checkbox_item_id "
        "correction_item_id newnames_item_id status created_at academic_year"
    ).split(),
    "shep_roster": (
        "village_id person_local_id display_name choice_label completeness first_seen_at retired_at superseded_by"
    ).split(),
    "shep_submissions": (
        "submission_id church_code village_id gathering_date gathering_type activity_label guest_count "
        "attendee_count submitted_by submitted_at processed_at status"
    ).split(),
    "shep_attendance_log": "submission_id village_id person_local_id person_name attended_flag loaded_at".split(),
    "shep_errors": "timestamp severity context church_code village_id message payload".split(),
}
# Lines added to the villages and submissions tabs after their export; ``tab`` says to which.
SHEET_COLUMNS["shep_added"] = ["added_id", "tab"] + list(
    dict.fromkeys(SHEET_COLUMNS["shep_villages"][1:] + SHEET_COLUMNS["shep_submissions"][1:])
)

LINE_COLUMN = "_line"


def _path(root: str, name: str, fmt: str) -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_envelope(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Landed JSON:API records with both payloads kept as JSON text."""
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(fmt).load(path)


def read_flat(spark: SparkSession, path: str | list[str], schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A flat export read with its declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(fmt).load(path)


def read_sheet(
    spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet", with_line: bool = False
) -> DataFrame:
    """A workbook tab as all-text columns in the declared order.

    CSV exports are bound by position (the header row is skipped, not trusted);
    Parquet exports by name.  With ``with_line``, ``_line`` numbers the lines in
    file order so that "first occurrence" rules have a meaning.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    if fmt == "csv":
        df = spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv(path)
    else:
        df = spark.read.schema(schema).format(fmt).load(path)
    # Spark reads large files first, so a line's number alone is not its place in the tab.
    within = F.col("_metadata.row_index") if fmt == "parquet" else F.monotonically_increasing_id()
    line = [F.struct(F.col("_metadata.file_path"), within.alias("row")).alias(LINE_COLUMN)] if with_line else []
    return df.select(*columns, *line)


class Landing:
    """The landing folder: one table per source name, read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.elsewhere: dict[str, list[str]] = {}

    def path(self, name: str) -> str | list[str]:
        """Where a table lies: in the landing folder, unless ``elsewhere`` names other folders for it."""
        return self.elsewhere.get(name) or _path(self.root, name, self.fmt)

    def envelope(self, name: str) -> DataFrame:
        if name not in ENVELOPE_TABLES:
            raise KeyError(f"unknown envelope table {name!r}")
        return read_envelope(self.spark, self.path(name), self.fmt)

    def records(self, record_type: str) -> DataFrame:
        """Envelope rows of one record type, read from the table that holds it."""
        for table, types in ENVELOPE_TABLES.items():
            if record_type in types:
                return self.envelope(table).filter(F.col("type") == record_type)
        raise KeyError(f"unknown record type {record_type!r}")

    def flat(self, name: str) -> DataFrame:
        """Rows of one export, whether it has a table of its own or shares one."""
        if name in SHARED_EXPORTS:
            table, export = SHARED_EXPORTS[name]
            return self.flat(table).filter(F.col("Export") == export)
        return read_flat(self.spark, self.path(name), FLAT_SCHEMAS[name], self.fmt)

    def table(self, name: str) -> DataFrame:
        """A landed table of an API source, of either kind."""
        return self.envelope(name) if name in ENVELOPE_TABLES else self.flat(name)

    def sheet(self, name: str, with_line: bool = False) -> DataFrame:
        return read_sheet(self.spark, self.path(name), SHEET_COLUMNS[name], self.fmt, with_line)

    def added_lines(self, tab: str) -> DataFrame:
        """Lines added to the villages or submissions tab later, in that tab's columns."""
        key, *rest = SHEET_COLUMNS[tab]
        lines = self.sheet("shep_added").filter(F.col("tab") == tab.removeprefix("shep_"))
        return lines.select(F.col("added_id").alias(key), *rest)


def read_stream(spark: SparkSession, root: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A landed table read as a stream of newly arriving files.

    The table is everything named ``name.parquet*`` under ``root``: single files,
    or folders of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet*")


def sheet_schema(name: str) -> T.StructType:
    """All-text schema of a workbook tab in its declared column order."""
    return T.StructType([T.StructField(c, T.StringType()) for c in SHEET_COLUMNS[name]])
