"""Document fingerprints by one-permutation MinHash, in column functions only.

Every word shingle is hashed once. The top bits of the hash choose a bin, and each bin keeps
its smallest hash. An empty bin borrows from a non-empty one that a fixed hash of the two
bins picks, so that equal sets borrow alike. Of each bin only the low-order bits are kept;
the estimate takes off the share of bins that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardstat.llm.bands import band_of, band_starts

#: Bins, as a power of two, and the low-order bits that are kept of each.
BIN_BITS = 7
KEPT_BITS = 8

WORD_SPACE = "[ \\t-\\r]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _bin(value: Column) -> Column:
    """The bin of a hash, from -64 to 63; bins of ascending hashes ascend."""
    return F.shiftright(value, 64 - BIN_BITS).cast("int")


def _shingles(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, or of the whole sequence if it is shorter."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WORD_SPACE), lambda word: word != "")
    return _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
        .when(F.size(w) < size, F.array(F.xxhash64(w)))
        .otherwise(F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))),
    )


def _densified(smallest: Column) -> Column:
    """A hash for every bin, from the smallest hashes of the non-empty ones."""
    half = 1 << (BIN_BITS - 1)

    def borrow(target: Column, bins: Column) -> Column:
        drawn = F.array_min(F.transform(bins, lambda b: F.shiftleft(F.hash(target, b).cast("bigint"), 8) + b + half))
        return (F.pmod(drawn, F.lit(256)) - half).cast("int")

    def fill(bins: Column) -> Column:
        return _let(
            F.map_from_arrays(bins, smallest),
            lambda held: F.transform(
                F.sequence(F.lit(-half), F.lit(half - 1)),
                lambda b: F.coalesce(F.try_element_at(held, b), F.try_element_at(held, borrow(b, bins))),
            ),
        )

    return F.when(F.size(smallest) == 2 * half, smallest).otherwise(_let(F.transform(smallest, _bin), fill))


def fingerprint(text: Column, size: int = 5) -> Column:
    """The packed fingerprint of a text as hexadecimal digits, two for each of 128 bins.

    Words are runs without ASCII white space. A text without words, or NULL, has the empty
    fingerprint.
    """
    low = F.lit((1 << KEPT_BITS) - 1).cast("bigint")
    packed = _let(
        F.sort_array(_shingles(text, size)),
        lambda hashes: _let(
            F.filter(hashes, lambda value, i: (i == 0) | (_bin(value) != _bin(F.get(hashes, i - 1)))),
            lambda smallest: F.when(F.size(smallest) == 0, F.lit("")).otherwise(
                F.array_join(F.transform(_densified(smallest), lambda v: F.substring(F.hex(v.bitwiseAND(low) + 256), 2, 2)), "")
            ),
        ),
    )
    return F.lower(packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingle sets, from 0 to 1; 0 if just one is empty."""
    bins = 1 << BIN_BITS
    chance = 2.0**-KEPT_BITS
    places = F.sequence(F.lit(0), F.lit(bins - 1))
    equal = F.size(F.filter(places, lambda i: F.substring(a, 2 * i + 1, F.lit(2)) == F.substring(b, 2 * i + 1, F.lit(2))))
    estimate = F.greatest((equal / bins - chance) / (1 - chance), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger doc_id; the last row gets the first one's.

    Rows are dealt into bands of ids, and the first row of each band also visits the band
    before, so no task sorts the whole table. Equal doc_ids follow each other by the order
    of the columns; rows without doc_id come first.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))
    keyed = documents.select("doc_id", *columns, key.alias("_key"))
    starts = band_starts(documents.select(key.alias("_key")), "_key")
    if not starts:
        return documents.select("doc_id", *columns, *(F.col(c).alias(f"next_{c}") for c in columns))
    bounds = F.array(*(F.lit(start).cast("bigint") for start in starts))
    visits = F.when(F.array_contains(bounds, F.col("_key")), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    dealt = keyed.withColumn("_band", band_of(F.col("_key"), starts)).withColumn("_guest", F.explode(visits))
    dealt = dealt.withColumn("_band", F.pmod(F.col("_band") - F.col("_guest").cast("int"), F.lit(len(starts))))
    order = Window.partitionBy("_band").orderBy("_guest", "_key", *columns)
    following = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where(~F.col("_guest")).select("doc_id", *columns, *(f"next_{c}" for c in columns))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes empty) and ``fingerprint`` of every row."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), fingerprint(text).alias("fingerprint"))
