"""Join of documents whose sets of word n-grams are alike, by MinHash banding."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.components import connected
from clickloom.llm.storage import written

# Most documents and n-grams of one side when a group of candidates is compared.
_BLOCK_DOCS = 2_000
_BLOCK_GRAMS = 2_000_000
_PAIRS_AT_ONCE = 4_000_000


def bands_for(threshold: float, recall: float, most: int = 20) -> tuple[int, int]:
    """Bands and rows per band that find a pair of likeness ``threshold`` with probability ``recall``.

    Of all settings with at most ``most`` bands, the one with the longest
    bands, which lets the fewest unlike pairs through."""
    for rows in count(12, -1):
        missed_by_one = 1 - threshold**rows
        for bands in range(1, most + 1):
            if 1 - missed_by_one**bands >= recall or rows == 1 and bands == most:
                return bands, rows


def grams(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words form one run."""
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(crc32, words), np.uint64, len(words))
    runs = np.zeros(max(len(words) - size + 1, 1), np.uint64)
    for k in range(min(size, len(words))):
        runs = (runs ^ hashed[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs


def _smallest(runs: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(runs), 512):
        np.minimum(least, (runs[start : start + 512, None] * factors).min(axis=0), out=least)
    return least


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    gram_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.998,
) -> DataFrame:
    """Classes of documents linked by a Jaccard likeness of ``threshold`` or more of their word n-grams.

    Documents with the same words are one entry from the start. Signatures
    of all entries are cut into bands (see ``bands_for``) and shuffled on the
    bands' hashes; entries that meet in a band are candidates. The full
    n-gram sets of candidates are then compared in blocks, which keeps the
    largest group in bounded memory, and only counts and connections leave a
    block, never its pairs.

    Returns ``doc_id``, ``class_id`` (the smallest id that links lead to),
    ``n_links`` (other documents linked to this one) and ``n_copies``
    (documents with the same words). A null text, or one without a word, is
    linked to none. Rows that share an id must share a text. Other columns
    are ignored. An empty table gives no rows.
    """
    bands, rows = bands_for(threshold, recall)
    factors = np.random.default_rng(7).integers(0, 1 << 63, bands * rows).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                runs = grams(words, gram_words)
                least = _smallest(runs, factors).reshape(bands, rows)
                hashed = [int.from_bytes(blake2b(b.tobytes(), digest_size=8).digest(), "little", signed=True) for b in least]
                found.append((blake2b(b" ".join(words), digest_size=16).digest() if words else None, len(runs), hashed))
            keys, sizes, hashes = zip(*found) if found else ((), (), ())
            columns = [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "n_grams", "bands"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = written(
        texts.mapInArrow(sketch, "doc_id long, words binary, n_grams long, bands array<long>"), "sketches"
    )
    entries = written(
        sketches.where("words IS NOT NULL")
        .groupBy("words")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")),
        "entries",
    )
    candidates = _candidates(entries)
    links = written(_compare(texts, candidates, gram_words, threshold), "links")
    edges = links.where("label <> node").select("node", F.col("label").alias("team"))
    classes = connected(edges.unionByName(edges.select(F.col("team").alias("node"), "team")))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    by_words = entries.select("words", "node", "copies").join(totals, "node", "left").join(classes, "node", "left")
    return sketches.select("doc_id", "words").join(by_words, "words", "left").select(
        "doc_id",
        F.coalesce("component", "node", "doc_id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("n_copies"),
    )


def _candidates(entries: DataFrame) -> DataFrame:
    """Entries that share a band with another, with their group and the number of blocks it needs."""
    banded = entries.select("node", F.posexplode("bands").alias("band", "hash"))
    shared = banded.groupBy("band", "hash").agg(F.min("node").alias("team"), F.count("*").alias("n")).where("n > 1")
    met = banded.join(shared, ["band", "hash"]).select("node", "team")
    groups = connected(met)
    sized = groups.join(entries.select("node", "copies", "n_grams"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / _BLOCK_DOCS, F.sum("n_grams") / _BLOCK_GRAMS)).cast("int").alias("blocks")
    )
    return written(sized.join(blocks, "component"), "candidates")


def _compare(texts: DataFrame, candidates: DataFrame, gram_words: int, threshold: float) -> DataFrame:
    """For every two blocks of a group: each entry's number of linked documents and its smallest connected entry."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.unique(grams(t.as_py().encode().split(), gram_words)).tobytes() for t in batch.column("text")]
            kept = batch.drop_columns(["text"])
            yield kept.append_column("grams", pa.array(runs, pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                own = row["component"], row["left"], row["right"]
                if own != key and held:
                    yield _linked(held, threshold)
                    held = []
                key = own
                held.append(row)
        if held:
            yield _linked(held, threshold)

    chosen = texts.join(candidates.withColumnRenamed("node", "doc_id"), "doc_id")
    with_sets = chosen.select("component", F.col("doc_id").alias("node"), "copies", "blocks", "text").mapInArrow(
        sets, "component long, node long, copies long, blocks int, grams binary"
    )
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    return (
        with_sets.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", other).alias("left"), F.greatest("own", other).alias("right"), "own", "node", "copies", "grams")
        .repartition("component", "left", "right")
        .sortWithinPartitions("component", "left", "right")
        .mapInArrow(compare, "node long, label long, links long")
    )


def _linked(rows: list[dict], threshold: float) -> pa.RecordBatch:
    """Compare the entries of two blocks (or of one with itself)."""
    rows = list({row["node"]: row for row in rows}.values())
    nodes = np.array([row["node"] for row in rows])
    copies = np.array([row["copies"] for row in rows])
    sets = [np.frombuffer(row["grams"], np.uint64) for row in rows]
    sizes = np.array(list(map(len, sets)))
    common = _common(sets, sizes)
    alike = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(alike, False)
    if rows[0]["left"] != rows[0]["right"]:  # pairs inside a block are another task's
        own = np.array([row["own"] for row in rows])
        alike &= own[:, None] != own[None, :]
    labels = nodes.copy()
    while True:
        nearest = np.where(alike, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        spread = np.minimum(labels, nearest)
        if (spread == labels).all():
            break
        labels = spread
    return pa.RecordBatch.from_pydict({"node": nodes, "label": labels, "links": alike @ copies})


def _common(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Number of n-grams that every two sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(np.concatenate(sets), kind="stable")
    ordered, owner = np.concatenate(sets)[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    spans = np.diff(np.append(starts, len(ordered)))
    common = np.zeros((n, n), np.float32)
    # Frequent n-grams as columns of a matrix, rare ones as pairs of their owners.
    frequent = spans > max(n / 16, 8)
    column = np.repeat(np.where(frequent, np.cumsum(frequent) - 1, -1), spans)
    for first in range(0, int(frequent.sum()), 1024):
        used = (column >= first) & (column < first + 1024)
        held = np.zeros((n, 1024), np.float32)
        held[owner[used], column[used] - first] = 1
        common += held @ held.T
    rare_starts, rare_spans = starts[~frequent], spans[~frequent]
    for span in np.unique(rare_spans[rare_spans > 1]):
        owners = owner[rare_starts[rare_spans == span][:, None] + np.arange(span)]
        step = max(1, _PAIRS_AT_ONCE // int(span) ** 2)
        for first in range(0, len(owners), step):
            some = owners[first : first + step]
            met = some[:, :, None] * n + some[:, None, :]
            common += np.bincount(met.ravel(), minlength=n * n).reshape(n, n)
    common[np.arange(n), np.arange(n)] = sizes
    return common
