"""Contact directory: one usable email, phone and postal address per person, whichever system holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from congregate.functions.cells import is_blank
from congregate.functions.keys import normalise

ADDRESS = ("street", "city", "state", "zip", "country")
#: Where each part of an address stands in the user export.
USER_ADDRESS = ("Address_Line_1", "City", "State_Province", "Zip_Postal_Code", "Country")


def _without_blocked(contacts: DataFrame, emails: DataFrame) -> DataFrame:
    """``contacts`` without the emails that any email record, of whichever person, marks as blocked."""
    blocked = emails.filter("is_blocked").select(normalise("email_address").alias("_blocked")).filter("_blocked <> ''").distinct()
    usable = F.when(F.col("_blocked").isNull(), F.col("email"))
    return contacts.join(blocked, normalise("email") == F.col("_blocked"), "left").withColumn("email", usable).drop("_blocked")


def _address(*parts: str) -> Column:
    """An address as one value, so that it is never mixed from two; null without a street and a city."""
    whole = F.struct(*[F.col(p).alias(name) for p, name in zip(parts, ADDRESS, strict=True)])
    return F.when(~is_blank(parts[0]) | ~is_blank(parts[1]), whole)


def contact_directory(people: DataFrame, contacts: DataFrame, users: DataFrame, emails: DataFrame) -> DataFrame:
    """Each unified person's email, phone and address, each from the first source that has a usable one.

    ``contacts`` are the latest contacts of primary-system people, ``users`` the newest exported users
    as landed.  An account that only perhaps belongs to the person (an ambiguous link) gives nothing.
    """
    own = contacts.select(
        "pco_person_id", F.col("email_address").alias("email"), F.col("phone_number").alias("phone"), _address(*ADDRESS).alias("address")
    )
    account = users.select(
        F.col("ID").cast("string").alias("es_user_id"),
        F.col("UserName").alias("email"), F.col("Phone").alias("phone"), _address(*USER_ADDRESS).alias("address"),
    )
    kinds = ("email", "phone", "address")
    own = _without_blocked(own, emails).select("pco_person_id", F.struct(*kinds).alias("pco"))
    account = _without_blocked(account, emails).select("es_user_id", F.struct(*kinds).alias("es"))
    trusted = ~F.col("match_confidence").eqNullSafe("ambiguous")
    both = (
        people.select("primary_source", "pco_person_id", "es_user_id", "match_confidence")
        .join(own, "pco_person_id", "left")
        .join(account, "es_user_id", "left")
        .withColumn("es", F.when(trusted, F.col("es")))
    )

    def first(kind: str) -> Column:
        """The chosen value and its source."""
        found = [F.col(f"{source}.{kind}") for source in ("pco", "es")]
        usable = [c.isNotNull() if kind == "address" else ~is_blank(c) for c in found]
        choices = [F.struct(c.alias("value"), F.lit(s).alias("source")) for c, s in zip(found, ("pco", "es"), strict=True)]
        return F.when(usable[0], choices[0]).when(usable[1], choices[1])

    return both.select(
        "primary_source", F.coalesce("pco_person_id", "es_user_id").alias("person_id"), *[first(k).alias(k) for k in kinds]
    ).select(
        "primary_source",
        "person_id",
        F.col("email.value").alias("email"),
        F.col("email.source").alias("email_source"),
        F.col("phone.value").alias("phone"),
        F.col("phone.source").alias("phone_source"),
        *[F.col(f"address.value.{part}").alias(part) for part in ADDRESS],
        F.col("address.source").alias("address_source"),
    )
