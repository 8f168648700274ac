"""Positional inverted index and phrase search over a corpus, using only built-in Spark functions.

The index is partitioned by document, as in search engines: each file holds the posting lists of the documents read
by one task. Building it shuffles no postings, and the posting list of a very common word is spread over all files.
Term frequencies are stored separately, so a search can be planned without reading any postings.

A term is the 64-bit hash of a word. The collision probability for a given pair of words is 1 in 2**64.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.runtime import materialize

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Words are never empty, so the empty string is a safe end-of-document marker. Its position is the document length.
_END_SENTINEL = ""
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
# Broadcast the phrase tables when the phrases total at most this many words, which keeps each table under 16 MB.
BROADCAST_WORDS = 200_000
_SALT_BUCKETS = 32
# Maximum number of 64-bit cells in the bitmap of candidate documents, regardless of corpus size.
_BITMAP_CELLS = 2**19
# Candidates are verified against the postings in a window of about this many words, regardless of document length.
_SPAN_WORDS = 64


@dataclass(frozen=True)
class PhraseIndex:
    """The index tables: ``postings`` (term, doc_id, position) and ``frequencies`` (term, frequency)."""

    postings: DataFrame
    frequencies: DataFrame

    def lengths(self) -> DataFrame:
        """Return doc_id and ``n_words`` for each non-null text. Files are sorted by term, so few pages are read."""
        end_markers = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_SENTINEL))
        )
        return end_markers.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )


@dataclass(frozen=True)
class SearchJoin:
    """Joins document rows to a phrase table while avoiding skew from common words or passages.

    Small searches broadcast the table. Larger ones salt the join key by doc_id and replicate the table for each salt.
    """

    words: int
    longest: int

    @classmethod
    def of(cls, phrases: DataFrame) -> "SearchJoin":
        return cls(
            *(
                size or 0
                for size in phrases.agg(
                    F.sum(F.size("words")), F.max(F.size("words"))
                ).first()
            )
        )

    @property
    def is_small(self) -> bool:
        return self.words <= BROADCAST_WORDS

    def compact(self, table: DataFrame) -> DataFrame:
        """Coalesce ``table`` to one partition if the search is small, so that grouping it needs no shuffle."""
        return table.coalesce(1) if self.is_small else table

    def __call__(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        if self.is_small:
            return rows.join(F.broadcast(table), key, how)
        salted = rows.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(_SALT_BUCKETS)))
        replicated = table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
        )
        return salted.join(replicated, [key, "salt"], how).drop("salt")


def split_words(text: Column) -> Column:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z. Null stays null."""
    all_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(all_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def write_index(docs: DataFrame, path: str) -> None:
    """Write the postings and term frequencies of ``docs`` (doc_id, text) to the new folder ``path``.

    Duplicate doc_ids are allowed only if they have the same text.
    """
    words = F.concat(split_words(F.col("text")), F.array(F.lit(_END_SENTINEL)))
    (
        docs.select(
            F.col("doc_id").cast("long"), F.posexplode(words).alias("position", "term")
        )
        .withColumn("term", F.xxhash64("term"))
        .sortWithinPartitions("term")
        .write.options(**_DELTA_ENCODING_OPTIONS)
        .parquet(f"{path}/postings")
    )
    frequencies = (
        _read_postings(docs.sparkSession, path)
        .groupBy("term")
        .agg(F.count("*").alias("frequency"))
    )
    frequencies.write.parquet(f"{path}/frequencies")


def read_index(spark: SparkSession, path: str) -> PhraseIndex:
    frequencies = spark.read.schema("term long, frequency long").parquet(
        f"{path}/frequencies"
    )
    return PhraseIndex(_read_postings(spark, path), frequencies)


def find_phrases(index: PhraseIndex, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Return all matches of ``phrases`` (phrase_id, words) as (phrase_id, doc_id, start, end, gaps), counted in words.

    A match has the phrase's words in order, with at most ``slack`` intervening words. ``gaps`` counts those words,
    so 0 means an exact match. Each start is reported once, with its earliest end (exclusive).

    The postings are scanned twice: first to intersect the posting lists of each phrase's two rarest terms, then to
    verify the other terms at the candidate positions only. Empty phrases never match, and duplicate phrase rows
    count once.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    join = SearchJoin.of(phrases)
    shifts = F.sequence(F.lit(0), F.lit(slack))
    hashed = phrases.select(
        "phrase_id", F.transform("words", lambda word: F.xxhash64(word)).alias("words")
    )
    search_plan = join.compact(
        materialize(
            join.compact(
                _select_rarest_pairs(index, join.compact(hashed).distinct(), join)
            )
        )
    )
    candidates = materialize(_find_candidates(index, search_plan, shifts, join))
    max_span = join.longest + slack
    width = max(_SPAN_WORDS, max_span)
    position = F.col("position")
    terms = search_plan.select(F.explode("words").alias("term")).distinct()
    posting_windows = (
        join(_prefilter_postings(index.postings, candidates), terms, "term", "semi")
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    F.floor((position - max_span) / width), F.floor(position / width)
                )
            ),
        )
        .repartition("doc_id", "stretch")
        .groupBy("doc_id", "stretch")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "term"))).alias("postings")
        )
    )
    return (
        join(candidates, search_plan.select("phrase_id", "words"), "phrase_id")
        .withColumn("stretch", F.floor(F.col("start") / width))
        .join(posting_windows, ["doc_id", "stretch"])
        .withColumn("end", F.explode(_find_match_end(slack)))
        .select(
            "phrase_id",
            "doc_id",
            "start",
            "end",
            (F.col("end") - F.col("start") - F.size("words")).alias("gaps"),
        )
    )


def _read_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("term long, doc_id long, position int").parquet(
        f"{path}/postings"
    )


def _select_rarest_pairs(
    index: PhraseIndex, phrases: DataFrame, join: SearchJoin
) -> DataFrame:
    """Select each phrase's two rarest terms, dropping phrases with a term that is missing from the index.

    ``offset`` is the position of ``rarest`` in the phrase, and ``apart`` is the signed distance from it to ``second``.
    """
    terms = phrases.select(
        "phrase_id",
        F.size("words").alias("size"),
        F.posexplode("words").alias("offset", "term"),
    )
    matched_terms = index.frequencies.join(
        F.broadcast(terms) if join.is_small else terms, "term"
    )
    rarest = F.col("ranked")[0]
    second_rarest = F.coalesce(F.get("ranked", 1), rarest)
    return (
        matched_terms.groupBy("phrase_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "offset", "term"))).alias(
                "ranked"
            )
        )
        .filter(F.size("ranked") == F.col("size"))
        .select(
            "phrase_id",
            F.sort_array(
                F.transform("ranked", lambda entry: entry.dropFields("frequency"))
            )["term"].alias("words"),
            rarest["offset"].alias("offset"),
            rarest["term"].alias("rarest"),
            second_rarest["term"].alias("second"),
            (second_rarest["offset"] - rarest["offset"]).alias("apart"),
        )
    )


def _find_candidates(
    index: PhraseIndex, search_plan: DataFrame, shifts: Column, join: SearchJoin
) -> DataFrame:
    """Find candidate start positions by intersecting the posting lists of each phrase's two rarest terms.

    Each posting of the rarest term sets its pair's bit at the position where the second term is expected. Each posting
    of the second term sets bit 0 at its own position. Bit collisions between pairs only cause false positives.
    """
    pairs = (
        search_plan.withColumn("shift", F.explode(shifts))
        .selectExpr(
            "phrase_id",
            "offset",
            "rarest",
            "second",
            "apart + int(signum(apart)) * shift AS distance",
        )
        .withColumn("mark", F.expr("shiftleft(2L, pmod(hash(rarest, distance), 63))"))
    )
    unpivot_expr = (
        "stack(2, rarest, distance, mark, second, 0, 1L) AS (term, distance, mark)"
    )
    intersections = (
        join(
            index.postings, pairs.selectExpr("second", unpivot_expr).distinct(), "term"
        )
        .groupBy("doc_id", F.expr("position + distance AS position"), "second")
        .agg(F.bit_or("mark").alias("marks"))
        .filter("marks & 1 = 1 AND marks != 1")
    )
    return (
        join(intersections, pairs, "second")
        .filter("marks & mark != 0")
        .withColumn("shift", F.explode(shifts))
        .selectExpr(
            "phrase_id", "doc_id", "position - distance - offset - shift AS start"
        )
        .distinct()
    )


def _prefilter_postings(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Use a fixed-size bitmap to drop most postings of non-candidate documents before the shuffle.

    Hash collisions only cause false positives, which let some unneeded postings through.
    """
    doc_hash = F.xxhash64("doc_id")
    cell = F.pmod(doc_hash, F.lit(_BITMAP_CELLS))
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(doc_hash, 58).cast("int"),
    )
    bitmap = candidates.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    return postings.join(
        F.broadcast(bitmap),
        (cell == F.col("cell")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "semi",
    )


def _find_match_end(slack: int) -> Column:
    """Greedily match ``words`` against the sorted ``postings`` from ``start``. Return [end], or null if no match."""
    start, length = F.col("start"), F.size("words")

    def make_state(num_matched: Column, end: Column) -> Column:
        return F.struct(num_matched.alias("found"), end.alias("end"))

    def advance(state: Column, posting: Column) -> Column:
        max_position = (
            start + state["found"] + F.when(state["found"] > 0, slack).otherwise(0)
        )
        is_next = posting["position"].between(start, max_position) & (
            posting["term"] == F.get("words", state["found"])
        )
        return F.when(
            is_next, make_state(state["found"] + 1, posting["position"] + 1)
        ).otherwise(state)

    def finish(state: Column) -> Column:
        return F.when(state["found"] == length, F.array(state["end"]))

    return F.aggregate("postings", make_state(F.lit(0), start), advance, finish)
