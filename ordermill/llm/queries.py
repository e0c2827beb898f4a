"""Run the corpus operators with production settings on a folder of `<table>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import warc
from ordermill.llm.compression_quality import fit_compression_model
from ordermill.llm.exact_dedup import mark_exact_duplicates
from ordermill.llm.labelled import TrainingExamples, assign_fold, sample_examples
from ordermill.llm.mixing import MixPlan, mix_sources, cyclic_weights
from ordermill.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from ordermill.llm.neighbours import TreeSearchConfig, nearest_neighbours
from ordermill.llm.packing import PLACEMENT_COLUMNS, pack_pieces
from ordermill.llm.texts import without_white_space, word_count
from ordermill.llm.token_counts import Vocabulary, count_tokens
from ordermill.llm.tokenizing import (
    tokenize_into_pieces,
    resolve_tokenizer_path,
    widen_token_ids,
)
from ordermill.llm.toxicity import SubwordModel, fit_subword_model
from ordermill.sources.scratch import materialize, scratch_folder

# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
# Use exact search, because approximate search loses recall when vector norms differ.
NEIGHBOUR_SEARCH = TreeSearchConfig(relaxation=1.0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    digest = F.sha2(without_white_space("text"), 256).alias("text_sha256")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", digest)
    marked = mark_exact_duplicates(
        docs, normalise=without_white_space, prefer_longest=True, with_text=False
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents connected by at least 80% word-bigram similarity."""
    return mark_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, with 20% of the labels held out of training."""
    held_out = _in_fold(0, of=5)
    model = fit_compression_model(
        _load_training_examples(spark, folder, "quality", held_out)
    )
    return _predict(
        read_table(spark, folder, "documents"), model.score("text"), held_out
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, with 25% of the labels held out of training."""
    score = fit_toxicity_model(spark, folder).score("text")
    return _predict(read_table(spark, folder, "documents"), score, _toxicity_held_out())


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return nearest_neighbours(vectors, queries, NUM_NEIGHBOURS, NEIGHBOUR_SEARCH)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's placement."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's unigram and BPE tokens using a 32k SentencePiece vocabulary."""
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    counts = count_tokens("text", vocabulary, ("unigram", "bpe")).alias("counts")
    counts_df = read_table(spark, folder, "documents").select("doc_id", counts)
    return counts_df.selectExpr(
        "doc_id", "counts.unigram AS n_tokens", "counts.bpe AS n_bpe_tokens"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        F.col("headers")[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_id",
    )
    return warc.with_originals(
        materialize(records, "records"), "page_id", "payload_bytes"
    ).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight and return the number of words used from each document."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    usage = plan_training_mix(doc_sizes, "size").usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def fit_toxicity_model(spark: SparkSession, folder: str) -> SubwordModel:
    """Fit the toxicity classifier on the labelled documents, excluding the held-out fold."""
    return fit_subword_model(
        _load_training_examples(spark, folder, "toxic", _toxicity_held_out())
    )


def plan_training_mix(docs: DataFrame, size: Column | str) -> MixPlan:
    """Plan a 5:2:1 source mix with a budget of 1.5x the corpus and at most 2 epochs per source."""
    return mix_sources(
        docs, size, cyclic_weights((5, 2, 1)), budget_share=1.5, max_epochs=2
    )


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, keeping each piece's token ids for `assemble_sequences`.

    Packing materializes and shuffles the ids, so they are only widened to 32 bits afterwards.
    """
    packed = pack_pieces(_tokenize_documents(docs, narrow=True), SEQUENCE_TOKENS)
    return packed.withColumn("ids", widen_token_ids("ids", "length")).select(
        *packed.drop(*PLACEMENT_COLUMNS).columns, _checksum(), *PLACEMENT_COLUMNS
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        _tokenize_documents(docs).select("*", _checksum()).drop("ids"), SEQUENCE_TOKENS
    )


def _tokenize_documents(docs: DataFrame, narrow: bool = False) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, narrow=narrow
    )


def _checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def _in_fold(fold: int, of: int) -> Column:
    return assign_fold("doc_id", of).eqNullSafe(fold)


def _toxicity_held_out() -> Column:
    return _in_fold(2, of=4)


def _load_training_examples(
    spark: SparkSession, folder: str, label: str, held_out: Column
) -> TrainingExamples:
    labels = read_table(spark, folder, "labels").where(~held_out)
    return sample_examples(read_table(spark, folder, "documents"), labels, label)


def _predict(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
