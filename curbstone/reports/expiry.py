"""Reports on tickets issued to vehicles with expired registrations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.counties import with_county
from curbstone.cleaning.prepare import YEARS, prepare
from curbstone.functions.dates import parse_legacy_expiry_date
from curbstone.functions.numbers import percentage
from curbstone.functions.vehicles import days_overdue, is_expired
from curbstone.operators.counting import count_expr
from curbstone.schema import VEHICLE_KEY


def expired_percent(prepared: DataFrame) -> DataFrame:
    """Return the yearly percentage of tickets with an expired registration. An unknown expiry counts as valid."""
    return expired_percent_from_marked(mark_expired(prepared))


def mark_expired(prepared: DataFrame) -> DataFrame:
    """Add an ``expired`` flag that is true for expired registrations and null otherwise."""
    return prepared.withColumn("expired", F.when(is_expired(), True))


def expired_percent_from_marked(marked: DataFrame) -> DataFrame:
    """Compute ``expired_percent`` from the output of ``mark_expired``, either row-level or pre-aggregated."""
    counts = marked.groupBy("year").agg(
        count_expr(marked).alias("total"),
        count_expr(marked, "expired").alias("expired"),
    )
    return with_expired_percent(counts)


def legacy_expired_percent(raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Compute ``expired_percent`` from raw tickets with the legacy expiry parser, alongside the corrected count."""
    with_legacy_expiry = raw.withColumn(
        "legacy_expiry", parse_legacy_expiry_date(F.col("vehicle_expiration_date"))
    )
    counts = (
        prepare(with_legacy_expiry, years)
        .groupBy("year")
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("legacy_expiry") < F.col("issue_date")).alias("expired"),
            F.count_if(is_expired()).alias("corrected"),
        )
    )
    return with_expired_percent(counts).select(
        "year", "total", "expired", "pct_expired", "corrected"
    )


def expired_vehicle_percent(prepared: DataFrame) -> DataFrame:
    """Count, per year, ticketed ``vehicles``, those with a ``known`` expiry and those ``expired`` on any ticket."""
    counts = (
        prepared.dropna(subset=VEHICLE_KEY)
        .groupBy("year", *VEHICLE_KEY)
        .agg(F.bool_or(is_expired()).alias("ever_expired"))
        .groupBy("year")
        .agg(
            F.count("*").alias("vehicles"),
            F.count("ever_expired").alias("known"),
            F.count_if("ever_expired").alias("expired"),
        )
    )
    return with_expired_percent(counts, of="vehicles")


def expired_tickets(prepared: DataFrame) -> DataFrame:
    """Return every ticket with an expired registration, including the number of days overdue."""
    return prepared.where(is_expired()).select(
        "summons_number",
        *VEHICLE_KEY,
        "issue_date",
        F.col("vehicle_expiration_date").alias("expiry_date"),
        days_overdue().alias("days_overdue"),
    )


def ticket_rollup(prepared: DataFrame) -> DataFrame:
    """Count tickets, distinct summonses and expired registrations by year, county and agency, with subtotals.

    ``level`` is the number of keys a row is grouped by, which distinguishes subtotals from null keys.
    """
    keys = ["year", "county", "issuing_agency"]
    facts = with_county(prepared).select(
        *keys, "summons_number", is_expired().alias("is_expired")
    )
    totals = facts.rollup(*keys).agg(
        (len(keys) - F.bit_count(F.grouping_id())).alias("level"),
        F.count("*").alias("n"),
        F.count_distinct("summons_number").alias("summonses"),
        F.count_if("is_expired").alias("expired"),
    )
    return totals.select("level", *keys, "n", "summonses", "expired")


def with_expired_percent(counts: DataFrame, of: str = "total") -> DataFrame:
    """Add ``pct_expired``: ``expired`` as a percentage of the column named by ``of``."""
    return counts.withColumn("pct_expired", percentage(F.col("expired"), F.col(of)))
