"""Document fingerprints that keep every shingle hash below a fixed fraction.

Unlike a sketch of fixed size, such a fingerprint grows with its document, so that a
short text found inside a very long one is still recognised, and the fingerprint of
several documents together is the union of theirs. Everything here is a column
expression: hashes are drawn from words inside Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.links import written
from fleetscope.operators.ordering import with_position

SHINGLE_WORDS = 5
FRACTION = 1 / 8
#: Hashes that a text keeps in any case, if it has so many: its lowest ones.
LEAST_HASHES = 16


def _limit(fraction: float) -> int:
    return int(fraction * 2**64) - 2**63


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _kept(hashes: Column, fraction: float) -> Column:
    """Of all hashes the low ones, or the lowest LEAST_HASHES if those are more; sorted."""
    low = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < _limit(fraction))))
    lowest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST_HASHES)
    return _bound(low, lambda x: F.when(F.size(x) >= LEAST_HASHES, x).otherwise(lowest))


def sketch(text: Column, *, words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """The hashes of a text's word shingles that lie in the lowest `fraction` of all hashes, sorted.

    Words are split at ASCII white space. A text with fewer words is one shingle. A text
    with few low hashes keeps its lowest LEAST_HASHES, so that only texts without words
    (null and empty ones too) have an empty sketch.
    """
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(of: Column) -> Column:
        last = F.size(of) - words
        many = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*(F.get(of, i + k) for k in range(words))))
        return F.when(F.size(of) > 0, many).otherwise(F.array().cast("array<bigint>"))

    return _bound(split, lambda s: _bound(hashes(s), lambda h: _kept(h, fraction)))


def likeness(a: Column, b: Column, *, fraction: float = FRACTION) -> Column:
    """How much of the smaller sketch the larger one contains, from 0 to 1; two empty ones are alike.

    Only hashes that both sketches would hold are compared: a long text keeps none above
    the limit, even if a short text inside it does. Where a short text has no others, there
    is nothing to tell by, and the likeness is 0.5.
    """
    reach = lambda s: F.when(F.size(s) < LEAST_HASHES, F.lit(2**63 - 1)).otherwise(F.greatest(F.element_at(s, -1), F.lit(_limit(fraction) - 1)))

    def compare(x: Column, y: Column, last: Column) -> Column:
        least = F.least(*(F.size(F.filter(s, lambda h: h <= last)) for s in (x, y)))
        shared = F.when(least > 0, F.size(F.array_intersect(x, y)) / least).otherwise(0.5)
        return F.when((F.size(x) == 0) | (F.size(y) == 0), (F.size(x) == F.size(y)).cast("double")).otherwise(shared)

    return _bound(a, lambda x: _bound(b, lambda y: _bound(F.least(reach(x), reach(y)), lambda last: compare(x, y, last))))


def merged(sketches: Column, *, fraction: float = FRACTION) -> Column:
    """Aggregate: the sketch of several documents taken as one set of shingles."""
    return _kept(F.flatten(F.collect_set(sketches)), fraction)


def as_string(sketch_column: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by dots."""
    return F.array_join(F.transform(sketch_column, F.hex), ".")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's sketch beside that of an edited text and that of the next document.

    The next document is the one with the next lower doc_id; after the lowest comes the
    highest. The edited text is the document with its second half, rounded down,
    replaced by as much of the next document's beginning as there is.

    Returns doc_id, n_chars, edited (the text), and the sketches own, of_edited and
    of_next. Null texts count as empty. doc_id must differ between rows; an only
    document comes after itself; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("own", sketch(F.col("text")))
    lengths = written(docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")), "fingerprints")
    ranked = written(with_position(lengths, [F.desc("doc_id")], name="rank"), "fingerprints")
    last = lengths.agg(F.count("*")).first()[0]
    following = ranked.select(F.col("doc_id").alias("next_id"), F.when(F.col("rank") == 1, last).otherwise(F.col("rank") - 1).alias("rank"))
    pairs = written(ranked.join(following, "rank").select(F.col("doc_id").alias("before"), "n_chars", "next_id"), "fingerprints")

    half = F.floor(F.col("n_chars") / 2).cast("int")
    borrowed = texts.join(pairs, texts["doc_id"] == pairs["next_id"]).select("before", "n_chars", F.substring("text", F.lit(1), half).alias("tail"), F.col("own").alias("of_next"))
    both = texts.join(borrowed, texts["doc_id"] == borrowed["before"])
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), "tail")
    both = both.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), edited.alias("edited"), "own", "of_next")
    return both.withColumn("of_edited", sketch(F.col("edited")))
