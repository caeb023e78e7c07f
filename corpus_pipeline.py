"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and packing.

Run it as ``spark-submit corpus_pipeline.py --data DIR --output DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from curbstone.llm import stages
from curbstone.llm.tables import read_table
from curbstone.session import build_session
from curbstone.sources.scratch import materialize, temporary_scratch

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("source_mix", stages.mix_sources),
    ("token_shards", stages.write_shards),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``data_dir`` and return the index of the shards written to ``output_dir``.

    Each intermediate result is materialized as Parquet in the shared scratch directory for the next stage to read.
    """
    *transform_stages, (_, write_shards) = STAGES
    docs_df = read_table(spark, data_dir, "documents")
    for _, transform in transform_stages:
        docs_df = materialize(transform(spark, docs_df, data_dir))
    return write_shards(spark, docs_df, data_dir, output_dir)


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_scratch(spark):
        print(
            f"Wrote {run(spark, args.data, args.output).count()} sequences to {args.output}"
        )


if __name__ == "__main__":
    main()
