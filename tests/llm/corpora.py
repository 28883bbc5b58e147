"""Builders for small test corpora. All words, texts and labels in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score label labels words matches row key draw epoch weight blocks tile root load cell asks "
    "rank start length offset ids n_tokens n_bytes class_id n_rows place payload shard content"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "!!! ???",
    "  two  blanks ▁ and\ta tab \r\n",
    "<s> <|endoftext|> </s><unk>",
    "İstanbul K ﬁ ① naïve “quoted” 漢字かな 👩‍👩‍👧 \x00   1234567",
    "it's we'll " + "=" * 5000,
    "a" * 30_000,
]

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu ve zé".split()


def random_words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(count)
    ]


def random_prose(random: Random, word_count: int) -> str:
    """Generate roughly ``word_count`` words, split into sentences and lines."""
    sentences = (
        " ".join(random_words(random, random.randint(4, 12)))
        for _ in range(max(word_count // 8, 1))
    )
    return "".join(
        s.capitalize() + random.choice([". ", ". ", ".\n"]) for s in sentences
    ).strip()


def make_document_rows(texts: Iterable[tuple[int | None, str | None]]) -> list[tuple]:
    return [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in texts
    ]


def make_documents_df(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, adding all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_document_rows(texts))
    )


def make_embeddings_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<float>", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
