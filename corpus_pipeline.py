"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes exact and near duplicates, then samples by source and packs.
Each stage's output is materialized to the shared directory, so losing an executor recomputes at
most part of one stage. A stage's input and intermediate tables are freed once its output is written.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--plan PLAN]
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import queries
from ordermill.llm.exact_dedup import drop_exact_duplicates
from ordermill.llm.near_dedup import drop_near_duplicates
from ordermill.llm.packing import assemble_sequences
from ordermill.llm.texts import without_white_space, word_count
from ordermill.llm.toxicity import drop_toxic
from ordermill.session import build_session
from ordermill.sources.scratch import materialize_job


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in `sf_dir`.

    Null text is scored as an empty string. If there are no toxic labels, all rows are kept.
    """
    return drop_toxic(
        docs, queries.fit_toxicity_model(spark, sf_dir), queries.SCORE_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id.

    Null, empty and blank texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(
        docs, normalise=without_white_space, prefer_longest=True
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates (80% five-word shingle overlap), keeping each cluster's smallest id.

    Texts with no words are kept. Identical rows are either all kept or all dropped.
    """
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix by source, returning each row zero, one or two times.

    Null is treated as a separate source. Texts with no words contribute nothing and are dropped.
    """
    return queries.plan_training_mix(docs, word_count("text")).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids and position in a sequence.

    Upsampled rows are packed once per occurrence. Null text is packed as an empty string.
    """
    return queries.tokenize_and_pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields empty output."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run upstream stages inside the last stage's job, so its input is freed when the job ends."""
    if not stages:
        return queries.read_table(spark, sf_dir, "documents")
    *upstream, (name, stage) = stages
    return materialize_job(
        spark, lambda: stage(spark, _run_stages(upstream, spark, sf_dir), sf_dir), name
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments, run all stages and write the training sequences."""
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences of token ids")
    parser.add_argument("--plan", help="new folder for each piece's place and checksum")
    args = parser.parse_args(argv)
    chunks = run(spark or build_session(), args.tables)
    assemble_sequences(chunks).write.parquet(args.output)
    if args.plan:
        chunks.drop("ids").write.parquet(args.plan)


if __name__ == "__main__":
    main()
