"""The warehouse: every model as a lazily built, memoised DataFrame over one landing folder.

``Warehouse(spark, root)`` reads the landed tables under ``root`` with their
declared schemas and exposes staging tables, current (newest-landing) rows,
identity, attendance and mart models.  Nothing is stored while a query is being
planned, so filters and column pruning reach the scans; only correction chains,
which are resolved in rounds, run jobs of their own.

Builds write each shared table once and let later models read it:
:meth:`Warehouse.store`.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from congregate.functions import cells
from congregate.operators.joins import unfold_pairs
from congregate.operators.rows import ENVELOPE_ORDER, EXPORT_ORDER, newest_landing
from congregate.plans import attendance, identity, marts
from congregate.plans.staging import ENVELOPE_SPECS, FLAT_COLUMNS, SHEET_SPECS, clean_sheet, conform_export, flatten_envelope
from congregate.session import configure
from congregate.sources.landing import LINE_COLUMN, Landing
from congregate.sources.tables import write_table

AS_OF_ZONE = "America/Los_Angeles"


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        zone: str = cells.DEFAULT_ZONE,
    ):
        self.spark = configure(spark)
        self.landing = Landing(spark, root, fmt)
        self.zone = zone
        self._staged: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}
        self._sheets: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ staging

    def staged(self, record_type: str) -> DataFrame:
        """Every landing of one record type, strictly typed (no filter, no de-duplication)."""
        if record_type not in self._staged:
            self._staged[record_type] = flatten_envelope(
                self.landing.records(record_type), ENVELOPE_SPECS[record_type]
            )
        return self._staged[record_type]

    def current(self, name: str) -> DataFrame:
        """Each record of one type (or id of one export) once, as its newest landing, typed."""
        if name not in self._current:
            if name in ENVELOPE_SPECS:
                newest = newest_landing(self.landing.records(name), "id", ENVELOPE_ORDER)
                self._current[name] = flatten_envelope(newest, ENVELOPE_SPECS[name])
            else:
                self._current[name] = conform_export(newest_landing(self.landing.flat(name), "ID", EXPORT_ORDER), name)
        return self._current[name]

    def export(self, name: str) -> DataFrame:
        """Every landed row of an export, conformed."""
        return conform_export(self.landing.flat(name), name)

    def sheet(self, tab: str) -> DataFrame:
        """A workbook tab typed leniently, rows with a blank key dropped."""
        if tab not in self._sheets:
            first_occurrence = tab == "shep_roster"
            self._sheets[tab] = clean_sheet(
                self.landing.sheet(tab, with_line=first_occurrence), tab, self.zone, keep_line=first_occurrence
            )
        return self._sheets[tab]

    def store(self, name: str, path: str) -> str:
        """Write a model to ``path`` and make later models read the written table.

        ``name`` is a record type, an export, a workbook tab or one of the models below.  A tab whose line
        order matters is still read from the landing, as written tables have no line numbers.
        """
        if name in ENVELOPE_SPECS or name in FLAT_COLUMNS:
            self._current[name] = self.spark.read.parquet(write_table(self.current(name), path))
        elif name in SHEET_SPECS and LINE_COLUMN in self.sheet(name).columns:
            write_table(self.sheet(name).drop(LINE_COLUMN), path)
        elif name in SHEET_SPECS:
            self._sheets[name] = self.spark.read.parquet(write_table(self.sheet(name), path))
        else:
            self.__dict__[name] = self.spark.read.parquet(write_table(getattr(self, name), path))
        return path

    # ------------------------------------------------------------ identity

    @property
    def persons(self) -> DataFrame:
        return self.current("Person")

    @property
    def users(self) -> DataFrame:
        return self.current("es_users")

    @cached_property
    def campus_dimension(self) -> DataFrame:
        return identity.campus_dimension(self.current("Campus"), self.current("es_locations"))

    @cached_property
    def person_custom_fields(self) -> DataFrame:
        return identity.person_custom_fields(self.current("FieldDatum"), self.current("FieldDefinition"))

    @cached_property
    def latest_contacts(self) -> DataFrame:
        return identity.latest_contact_per_person(
            self.current("Email"), self.current("PhoneNumber"), self.current("Address")
        )

    @cached_property
    def folded_links(self) -> DataFrame:
        return identity.folded_links(self.persons, self.current("Email"), self.users, self.campus_dimension)

    @property
    def person_links(self) -> DataFrame:
        return unfold_pairs(self.folded_links)

    @cached_property
    def best_links(self) -> DataFrame:
        return identity.best_links(self.persons, self.current("Email"), self.users, self.campus_dimension)

    @cached_property
    def person_dimension(self) -> DataFrame:
        return identity.person_dimension(
            self.persons,
            self.best_links,
            identity.unlinked_users(self.persons, self.current("Email"), self.users),
            self.latest_contacts,
            self.person_custom_fields,
        )

    # ------------------------------------------------------------ attendance

    @cached_property
    def roster_chains(self) -> DataFrame:
        return attendance.roster_chains(self.sheet("shep_roster"))

    @cached_property
    def attendance_resolved(self) -> DataFrame:
        return attendance.attendance_resolved(
            self.sheet("shep_attendance_log"), self.sheet("shep_submissions"), self.roster_chains
        )

    @cached_property
    def membership_windows(self) -> DataFrame:
        return attendance.membership_windows(self.roster_chains, self.attendance_resolved)

    @cached_property
    def village_dimension(self) -> DataFrame:
        return attendance.village_dimension(
            self.sheet("shep_villages"), self.sheet("shep_churches"), self.campus_dimension
        )

    @cached_property
    def village_member_dimension(self) -> DataFrame:
        return attendance.village_member_dimension(
            self.roster_chains, self.village_dimension, self.membership_windows, self.persons
        )

    @cached_property
    def submission_facts(self) -> DataFrame:
        return attendance.submission_facts(self.sheet("shep_submissions"), self.sheet("shep_attendance_log"))

    @cached_property
    def gathering_facts(self) -> DataFrame:
        return attendance.gathering_facts(
            self.sheet("shep_submissions"), self.attendance_resolved, self.membership_windows
        )

    @cached_property
    def attendance_facts(self) -> DataFrame:
        return attendance.attendance_facts(
            attendance.gatherings(self.sheet("shep_submissions")), self.attendance_resolved, self.membership_windows
        )

    # ------------------------------------------------------------ marts

    def attendance_as_of(self) -> dt.date:
        """Default as-of date of the attendance marts: the workbook's last load day, in the workbook zone."""
        value = (
            self.sheet("shep_attendance_log")
            .agg(F.max(F.to_date(F.from_utc_timestamp("loaded_at", AS_OF_ZONE))))
            .first()[0]
        )
        return value or dt.date.today()

    def check_in_as_of(self) -> dt.date:
        """Default as-of date of the check-in mart: the UTC day of the newest landed check-in record."""
        value = (
            self.landing.envelope("pco_checkin_records").agg(F.max(F.to_date("_extracted_at"))).first()[0]
        )
        return value or dt.date.today()

    def village_trends(self, as_of: dt.date | str | None = None) -> DataFrame:
        return marts.village_trends(self.gathering_facts, as_of or self.attendance_as_of())

    def member_engagement(self, as_of: dt.date | str | None = None, **thresholds) -> DataFrame:
        return marts.member_engagement(
            self.attendance_facts, self.roster_chains, as_of or self.attendance_as_of(), **thresholds
        )

    def person_engagement(self, as_of: dt.date | str | None = None) -> DataFrame:
        return marts.person_engagement(self.person_dimension, self.current("CheckIn"), as_of or self.check_in_as_of())
