"""Compare the yearly extracts with each other and with the feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.versions import deduplicate_versions, get_latest_deliveries
from curbstone.operators.counting import count_by, value_counts
from curbstone.operators.lookup import broadcast_if_small, lookup_join
from curbstone.schema import SOURCE_COLUMNS
from curbstone.sources.scratch import materialize

DRIFT_COLUMNS = (
    "violation_county",
    "issuing_agency",
    "violation_code",
    "plate_type",
    "registration_state",
    "vehicle_make",
    "street_name",
    "violation_description",
)


def compute_overlap(tickets: DataFrame) -> DataFrame:
    """For each pair of overlapping extracts, count the summons numbers in both (``shared``) and those
    whose rows are not all identical across the two (``changed``).

    Rows are shuffled as 64-bit hashes. Each summons is then reduced to its version history: which extracts
    contain it and which of them match. There are few distinct histories, and only those are exploded into pairs.
    """
    row_hash = F.xxhash64(
        *[part for name in SOURCE_COLUMNS for part in (F.isnull(name), F.col(name))]
    )
    unique_version = F.when(
        F.min("fingerprint") == F.max("fingerprint"), F.min("fingerprint")
    )
    shared_summonses = (
        tickets.dropna(subset="summons_number")
        .withColumn("fingerprint", row_hash)
        .groupBy("summons_number", "fiscal_year")
        .agg(unique_version.alias("version"))
        .groupBy("summons_number")
        .agg(
            F.sort_array(F.collect_list(F.struct("fiscal_year", "version"))).alias(
                "extracts"
            )
        )
        .where(F.size("extracts") > 1)
    )

    # A version's ID is the position of the first extract containing it; extracts with multiple versions get null.
    versions = F.col("extracts.version")
    version_ids = F.transform(
        versions, lambda version: F.array_position(versions, version)
    )
    history = F.arrays_zip(
        F.col("extracts.fiscal_year").alias("year"), version_ids.alias("version")
    )
    versions_match = F.col("a.version") == F.col("b.version")
    return (
        count_by(shared_summonses.select(history.alias("history")), ["history"])
        .withColumn("a", F.explode("history"))
        .withColumn(
            "b",
            F.explode(
                F.filter("history", lambda entry: entry["year"] > F.col("a.year"))
            ),
        )
        .groupBy(F.col("a.year").alias("year_a"), F.col("b.year").alias("year_b"))
        .agg(
            F.sum("n").alias("shared"),
            F.sum(F.when(versions_match, 0).otherwise(F.col("n"))).alias("changed"),
        )
    )


def compute_drift(
    tickets: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure each column's distribution drift from the previous year's extract, treating null as a value.

    ``distance`` is the total variation distance between the two years' distributions, from 0 to 1.
    ``new_values`` and ``lost_values`` count the values found only in the current or previous year, respectively.
    """
    totals = _with_previous_year_counts(count_by(tickets, ["fiscal_year"]), []).toDF(
        "fiscal_year", "rows", "rows_before"
    )
    counts = _with_previous_year_counts(
        value_counts(tickets, columns, per=["fiscal_year"]), ["column_name", "value"]
    )
    frequency_diff = F.abs(
        F.try_divide("n", "rows") - F.try_divide("n_before", "rows_before")
    )
    return (
        lookup_join(
            counts, totals, ["fiscal_year"], usage=totals.withColumnRenamed("rows", "n")
        )
        .where((F.col("rows") > 0) & (F.col("rows_before") > 0))
        .groupBy("column_name", "fiscal_year")
        .agg(
            (F.sum(frequency_diff) / 2).alias("distance"),
            F.count_if(F.col("n_before") == 0).alias("new_values"),
            F.count_if(F.col("n") == 0).alias("lost_values"),
        )
    )


def count_corrections_by_column(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """Count per-column changes between each stored summons's current row and its latest feed delivery.

    ``corrections`` counts the rows compared, ``filled`` the nulls populated, ``cleared`` the values set to null
    and ``changed`` the values replaced. Many cleared values mean that a full-row upsert would lose data.
    """
    updates = materialize(get_latest_deliveries(feed))
    # Materializing the join means its output need not stay partitioned by key, so Spark can split skewed keys.
    matched = tickets.join(
        broadcast_if_small(updates.select("summons_number")), "summons_number", "semi"
    )
    stored = deduplicate_versions(materialize(matched))
    columns = [name for name in SOURCE_COLUMNS if name != "summons_number"]

    def build_change_flags(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            (old.isNull() & new.isNotNull()).alias("filled"),
            (old.isNotNull() & new.isNull()).alias("cleared"),
            (old != new).alias("changed"),
        )

    change_counts = [
        F.count_if(name).alias(name) for name in ("filled", "cleared", "changed")
    ]
    return (
        stored.alias("old")
        .join(updates.alias("new"), "summons_number")
        .select(F.inline(F.array(*map(build_change_flags, columns))))
        .groupBy("column_name")
        .agg(F.count("*").alias("corrections"), *change_counts)
    )


def _with_previous_year_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n`` and the previous year's ``n_before`` per ``fiscal_year`` and key, using 0 for missing counts."""

    def build_entry(year: Column, n: Column, n_before: Column) -> Column:
        return F.struct(
            year.alias("fiscal_year"), n.alias("n"), n_before.alias("n_before")
        )

    year = F.col("fiscal_year")
    n = F.col("n")
    zero = F.lit(0)
    year_entries = F.array(
        build_entry(year, n, zero), build_entry(F.try_add(year, F.lit(1)), zero, n)
    )
    return (
        counts.select(*keys, F.inline(year_entries))
        .groupBy("fiscal_year", *keys)
        .agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    )
