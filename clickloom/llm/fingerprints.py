"""Fingerprints of documents by one-permutation MinHash, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A fingerprint keeps the lowest BITS bits of BINS smallest hashes.
BINS = 128
BITS = 8
RUN_WORDS = 5

# Documents that one window task reads when each is paired with the next,
# about, and the most tasks' boundaries to keep on the driver.
_BUCKET_ROWS = 4_000
_MAX_BUCKETS = 20_000


# An empty bin b first asks the bins (b * factor + shift) modulo BINS, in turn.
_TRIES = [(2 * ((37 * n * n + 11 * n) % (BINS // 2)) + 1, (53 * n + 29) % BINS) for n in range(1, 9)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _bin(hashed: Column) -> Column:
    """0 to ``BINS - 1``, rising with the hash as a signed number."""
    return F.shiftright(hashed, 64 - (BINS - 1).bit_length()).cast("int") + F.lit(BINS // 2)


def min_hashes(text: Column) -> Column:
    """The low-order bits of the text's smallest hash in each bin, as ``array<tinyint>``.

    Every run of five words is hashed once; the top bits of the hash choose a
    bin. An empty bin asks other bins in an order of its own and borrows
    from the first that is filled, so that like sets borrow alike.
    Words are separated by ASCII white space; fewer than five form one run.
    A null text, or one without a word, has the empty array."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(inner) > 0, _let(F.split(inner, "[ \\t-\\r]+"), _of_words)).otherwise(F.array().cast("array<tinyint>"))


def _of_words(words: Column) -> Column:
    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - F.lit(RUN_WORDS), F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN_WORDS)]))

    hashed = _let(F.transform(words, lambda w: F.xxhash64(w)), runs)
    return _let(F.sort_array(hashed), lambda ordered: _let(_smallest_per_bin(ordered), _fill_bins))


def _smallest_per_bin(ordered: Column) -> Column:
    other_bin = lambda h, before: F.shiftrightunsigned(h.bitwiseXOR(before), 64 - (BINS - 1).bit_length()) != 0
    return F.filter(ordered, lambda h, i: other_bin(h, F.get(ordered, i - 1)) | (i == 0))


def _fill_bins(smallest: Column) -> Column:
    every_bin = F.sequence(F.lit(0), F.lit(BINS - 1))
    return _let(
        _spread(smallest), lambda spread: F.transform(every_bin, lambda b: _low_bits(_own_or_borrowed(spread, smallest, b)))
    )


def _spread(smallest: Column) -> Column:
    """One hash for each bin: its own, or that of a bin before it, which shows that it is empty."""
    first = F.array_repeat(F.get(smallest, F.lit(0)), _bin(F.get(smallest, F.lit(0))))
    until_next = lambda h, i: F.array_repeat(
        h, F.coalesce(_bin(F.get(smallest, i + 1)), F.lit(BINS)) - _bin(h)
    )
    return F.concat(first, F.flatten(F.transform(smallest, until_next)))


def _own_or_borrowed(spread: Column, smallest: Column, empty: Column) -> Column:
    def own(b: Column) -> Column:
        return F.when(_bin(F.get(spread, b)) == b, F.get(spread, b))

    tries = [own((empty * F.lit(factor) + F.lit(shift)) % F.lit(BINS)) for factor, shift in _TRIES]
    offers = F.transform(smallest, lambda h: F.struct(F.xxhash64(empty, _bin(h)).alias("turn"), h.alias("hash")))
    return F.coalesce(own(empty), *tries, F.array_min(offers)["hash"])


def _low_bits(hashed: Column) -> Column:
    return (hashed.bitwiseAND(F.lit((1 << BITS) - 1)) - F.lit(1 << (BITS - 1))).cast("tinyint")


def packed(values: Column) -> Column:
    """The values of ``min_hashes`` as hexadecimal digits, two for each bin."""
    digits = F.transform(values, lambda v: F.lpad(F.hex(v.cast("int") + F.lit(1 << (BITS - 1))), BITS // 4, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard likeness of two texts from their ``min_hashes``, 0 to 1.

    The share of equal bins, less those that agree by chance in ``BITS``
    bits. Two texts without a word are alike; one without is unlike any other."""
    by_chance = 2.0**-BITS
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / F.lit(float(BINS))
    corrected = F.greatest((equal - F.lit(by_chance)) / F.lit(1 - by_chance), F.lit(0.0))
    return F.when((F.size(left) == 0) | (F.size(right) == 0), (F.size(left) == F.size(right)).cast("double")).otherwise(
        corrected
    )


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``: a struct of ``columns`` of the document with the next lower id.

    The lowest id is followed by the highest. Documents are exchanged once,
    into ranges of ids; each range also gets a copy of the row that follows it."""
    count = docs.count()
    buckets = min(max(count // _BUCKET_ROWS, 1), _MAX_BUCKETS)
    inner = docs.select(F.percentile_approx(F.col(id_col).cast("double"), [i / buckets for i in range(1, buckets)] or [0.5]))
    bounds = sorted(set((inner.first()[0] or []) if buckets > 1 else []))
    ranges = Bucketizer(
        splits=[-float("inf"), *(bounds or [0.0]), float("inf")], inputCol="__position", outputCol="__range", handleInvalid="keep"
    )
    ranged = ranges.transform(docs.withColumn("__position", F.col(id_col).cast("double"))).drop("__position")
    tops = ranged.groupBy("__range").agg(F.max(id_col).alias("__top"))
    following = Window.orderBy("__range")
    visits = F.coalesce(F.lead("__range").over(following), F.first("__range").over(following))
    visitors = (
        ranged.drop("__range")
        .join(F.broadcast(tops.select("__top", visits.alias("__range"))), F.col(id_col) == F.col("__top"))
        .drop("__top")
        .withColumn("__visitor", F.lit(True))
    )
    order = Window.partitionBy("__range").orderBy("__visitor", F.desc(id_col), *columns)
    return (
        ranged.withColumn("__visitor", F.lit(False))
        .unionByName(visitors)
        .withColumn("next", F.lead(F.struct(*columns)).over(order))
        .where(~F.col("__visitor"))
        .drop("__range", "__visitor")
    )


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text``, its ``hashes`` (see ``min_hashes``) and ``fingerprint`` for every row.

    Null texts become empty. Equal texts have equal fingerprints. Repeated
    rows are all returned; other columns are ignored."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    hashed = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), min_hashes(text).alias("hashes"))
    return hashed.withColumn("fingerprint", packed(F.col("hashes")))
