"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally. Extra input columns with these names must not affect results.
CONFLICTING_COLUMNS = (
    "score keep votes good posterior features fingerprint label component_id position term start words items n_hit "
    "size target offset taken name block centroid nearest spans count rank group cell distance slot_section a.b "
    "row row_no digest first index_id messages audit section serial long_id evidence word"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two Words",
    "ÉCOLE École école",
    "a b\x0bc\x00d",
    "😀 😀 😀 😀",
    "12 34 !!",
]
_SYLLABLES = "ba re mo ti lun des ka por vi sen to mar ge il nu fo".split()
_FUNCTION_WORDS = "the of and to in a is it for on".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences that mix random pseudo-words with common function words."""
    rng, sentences = Random(seed), []
    for offset in range(0, words, 12):
        sentence = (
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(min(12, words - offset))
        )
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given schema, then append any ``CONFLICTING_COLUMNS`` not already present."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame with doc_id, text and any extra string columns."""
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        **dict.fromkeys(["text", *extra_columns], pa.string())
    )
