"""Entity resolution for street names that refer to the same road."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.csv_text import is_blank
from curbstone.operators.components import connected_components
from curbstone.operators.counting import most_frequent_value, count_by
from curbstone.operators.lookup import lookup_join
from curbstone.sources.scratch import materialize


def group_street_names(tickets_df: DataFrame) -> DataFrame:
    """Group street names that are linked by shared street codes, directly or transitively.

    Returns each ``street_name`` with its ticket count ``n`` and its group's most frequent name (``group_name``),
    name count (``group_size``) and ticket count (``group_n``). Tickets missing a name or code are excluded.
    """
    valid_df = tickets_df.where(
        (F.col("street_code1") > 0) & ~is_blank(F.col("street_name"))
    )
    pairs_df = materialize(count_by(valid_df, ["street_name", "street_code1"]))

    # Link each of a name's codes to its minimum code (the anchor). This gives the same connected components
    # as linking names pairwise, with only one edge per (name, code) pair and numeric node IDs.
    names_df = materialize(
        pairs_df.groupBy("street_name").agg(
            F.min("street_code1").alias("anchor"), F.sum("n").alias("n")
        )
    )
    edges_df = lookup_join(
        pairs_df, names_df.drop("n"), ["street_name"], usage=names_df
    )
    components_df = connected_components(
        edges_df.select("street_code1", "anchor").toDF("a", "b")
    )

    joined_df = lookup_join(
        names_df, components_df.withColumnRenamed("node", "anchor"), ["anchor"]
    )
    members_df = joined_df.select(
        "street_name", "n", F.coalesce("component", "anchor").alias("road")
    )
    roads_df = materialize(
        members_df.groupBy("road").agg(
            most_frequent_value("street_name").alias("group_name"),
            F.count("*").alias("group_size"),
            F.sum("n").alias("group_n"),
        )
    )
    return lookup_join(
        members_df,
        roads_df,
        ["road"],
        usage=roads_df.withColumnRenamed("group_size", "n"),
    ).drop("road")
