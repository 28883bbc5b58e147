"""Queries that run each operator with production parameters on a corpus directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.byte_bpe import ByteBpe, vocabulary_path
from weirhouse.llm.collision_search import approximate_top_k
from weirhouse.llm.exact_search import exact_top_k
from weirhouse.llm.license_rules import BASE_RULES
from weirhouse.llm.licenses import scan_licenses
from weirhouse.llm.mixing import plan_mixture
from weirhouse.llm.near_duplicates import find_duplicate_classes
from weirhouse.llm.packing import pack_documents
from weirhouse.llm.quality import fit_quality
from weirhouse.llm.tables import id_column, read_documents, read_table
from weirhouse.llm.token_counts import PieceModel, count_tokens
from weirhouse.llm.toxicity import fit_toxicity
from weirhouse.llm.warc import read_warc, resolve_revisits, write_warc
from weirhouse.session import materialize, new_scratch_path

TRAINING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report licenses per document, counting the three base phrases even when superseded."""
    base_matches = F.filter("matches", lambda match: match["rule"] < len(BASE_RULES))
    base_labels = F.array_distinct(base_matches["label"])
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours of every 20th embedding by integer inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20, scale=64)


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th embedding by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return approximate_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return training_pieces(read_documents(spark, sf_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    documents = read_documents(spark, sf_dir)
    model = fit_toxicity(documents, training_labels(spark, sf_dir))
    scored = documents.select("doc_id", _is_held_out(), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without held-out labels."""
    documents = read_documents(spark, sf_dir)
    model = fit_quality(documents, training_labels(spark, sf_dir))
    meets_threshold = F.col("score") >= 0.5
    return (
        documents.select("doc_id", _is_held_out(), model.scores().alias("scores"))
        .select("doc_id", "held_out", "scores.*")
        .withColumns(
            {"predicted": meets_threshold.cast("int"), "keep": meets_threshold}
        )
    )


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 4,096-token context window."""
    model = PieceModel(vocabulary_path(COUNTING_VOCABULARY))
    counts = count_tokens(read_documents(spark, sf_dir), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage and read back the record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir)
    payload_size = F.length("payload").cast("bigint")
    return resolve_revisits(
        read_warc(spark, warc_dir), payload_bytes=payload_size
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the canonical one to keep."""
    classes = find_duplicate_classes(read_documents(spark, sf_dir))
    return classes.selectExpr("doc_id", "class_id", "doc_id = class_id AS keep")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in a flattened, corpus-sized source mixture."""
    token_counts = training_token_counts(read_documents(spark, sf_dir))
    return plan_mixture(token_counts).apply(token_counts)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training split of the labels; 20% are held out for evaluation."""
    return read_table(spark, sf_dir, "labels").filter(~_is_held_out())


def training_token_counts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``n_tokens``, counting the EOS token as packing does."""
    n_tokens = ByteBpe(vocabulary_path(TRAINING_VOCABULARY)).count() + 1
    return materialize(
        documents.select(id_column(), "source", n_tokens.alias("n_tokens"))
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a checksum of each piece's token ids."""
    pieces = pack_documents(documents, ByteBpe(vocabulary_path(TRAINING_VOCABULARY)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias(
        "held_out"
    )
