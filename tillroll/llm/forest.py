"""Near-duplicate texts by an LSH forest: several orders of MinHash signatures, cut as deep as each region needs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import portions
from tillroll.llm.components import components
from tillroll.llm.shingles import mixed, shingle_sets
from tillroll.llm.similar_texts import PARITY_BITS, linked
from tillroll.session import shared_work_dir

HASHES = 64
ORDERS = 16
#: Common prefixes at which an order may be cut. A region with more members than ``CROWDED`` is cut at the next one.
DEPTHS = (3, 5, 8, 12)
CROWDED = 64
_FACTORS = np.random.default_rng(12).integers(0, 2**63, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
SIGNED = "id long, n_shingles long, low long, high long, parity binary, bits array<long>, prefixes array<long>"


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of every hash function over each set, which may not be empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    shingles = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(shingles * factor, starts) for factor in _FACTORS], axis=1)


def prefix_hashes(signatures: np.ndarray) -> np.ndarray:
    """Per signature and order, a hash of the prefix at each of ``DEPTHS``.

    Every order reads the signature from another place on and goes round.
    """
    out = np.zeros((len(signatures), ORDERS, len(DEPTHS)), np.uint64)
    for order in range(ORDERS):
        prefix = np.full(len(signatures), order + 1, np.uint64)
        for depth in range(DEPTHS[-1]):
            prefix = mixed(prefix * np.uint64(3) + signatures[:, (order * HASHES // ORDERS + depth) % HASHES])
            if depth + 1 in DEPTHS:
                out[:, order, DEPTHS.index(depth + 1)] = prefix
    return out.reshape(len(signatures), -1)


def signed_texts(texts: DataFrame, words: int) -> DataFrame:
    """Size, a 128-bit hash, parity bits and the prefixes of all orders for every text's shingle set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = shingle_sets(batch["text"].to_pylist(), words)
            filled = [s for s in sets if len(s)]
            prefixes = prefix_hashes(min_hashes(filled)) if filled else np.zeros((0, 0), np.uint64)
            ends = np.cumsum([0, *(len(s) > 0 for s in sets)]) * prefixes.shape[1]
            parity = [np.packbits(np.bincount((s % PARITY_BITS).astype(int), minlength=PARITY_BITS) & 1).tobytes() for s in sets]
            low, high = (np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64) for f in (np.copy, lambda s: mixed(s + np.uint64(1))))
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(prefixes.ravel().view(np.int64)))
            columns = [batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(low.view(np.int64)), pa.array(high.view(np.int64))]
            bits = pa.FixedSizeListArray.from_arrays(pa.array(np.frombuffer(b"".join(parity), np.int64)), PARITY_BITS // 64)
            columns += [pa.array(parity, pa.binary()), bits.cast(pa.list_(pa.int64())), lists]
            yield pa.record_batch(columns, [column.split()[0] for column in SIGNED.split(", ")])

    return texts.mapInArrow(signed, SIGNED)


def regions(signed: DataFrame) -> DataFrame:
    """``region, id`` for the documents that stand together in some order.

    A region is all documents with a common prefix. Crowded ones are cut at
    the next depth, again and again, so each region is as deep as it needs to
    be. Documents alone in theirs are left out.
    """
    depths = len(DEPTHS)
    cuts = [F.get("prefixes", F.col("order") * depths + place).alias(f"at_{place}") for place in range(depths)]
    left = signed.select("id", "prefixes", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order")).select("id", *cuts)
    done = None
    for place in range(depths):
        sizes = left.groupBy(F.col(f"at_{place}").alias("region")).agg(F.count("*").alias("members")).where("members > 1")
        deeper = [f"at_{p}" for p in range(place + 1, depths)]
        shared = left.join(sizes, F.col(f"at_{place}") == F.col("region")).select("region", "id", "members", *deeper).checkpoint()
        crowded = (F.col("members") > CROWDED) if deeper else F.lit(False)
        here, left = shared.where(~crowded).select("region", "id"), shared.where(crowded).select("id", *deeper)
        done = here if done is None else done.union(here)
    return done


def plausible_pairs(rows: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one region and different components whose parity bits allow a link.

    Sets differ in at least as many shingles as their bits do. The bits are
    part of the join's condition, so only plausible pairs leave it.
    """
    words = [F.get("bits", F.lit(i)).alias(f"bits_{i}") for i in range(PARITY_BITS // 64)]
    rows = rows.select("region", "id", "component").join(signed.select("id", "n_shingles", *words), "id").checkpoint()
    one, other = rows.alias("one"), rows.alias("other")
    differ = sum(F.bit_count(F.col(f"one.bits_{i}").bitwiseXOR(F.col(f"other.bits_{i}"))) for i in range(len(words)))
    alike = (100 + percent) * differ <= (100 - percent) * (F.col("one.n_shingles") + F.col("other.n_shingles"))
    pairs = one.join(other, (F.col("one.region") == F.col("other.region")) & (F.col("one.component") < F.col("other.component")) & alike)
    return pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between similar texts: ``doc_id, n_shingles, component_id, kept``.

    A text's set is its distinct shingles of ``words`` words, with A-Z as a-z.
    Two documents link when their sets' Jaccard similarity is at least
    ``percent`` percent. ``component_id`` is the smallest id reachable by links
    and ``kept`` marks the document that has it.

    Equal sets are handled as one. The others are sorted by their MinHash
    signatures in 16 orders; those with the longest prefixes in common are
    candidates (see ``regions``), and every link is confirmed on the full sets.
    In each region all documents are first compared with one of them, another
    one in every order, so that a group of near copies soon is one component;
    then those that this leaves in different components with each other.
    Two sets that are 85% alike miss each other in every order with a
    probability of 3 in 10 million, or of 1 in 200 where all their regions are cut at depth 8.

    Null, empty and blank texts have no shingles and stand alone. Repeated rows
    each get a row; an id with several texts links by any of them. Rows without
    an id link with nothing, have no component and are kept.
    """
    shared_work_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = signed_texts(texts, words).checkpoint()
    same = ["n_shingles", "low", "high"]
    with_words = signed.where("id IS NOT NULL AND n_shingles > 0")
    first = with_words.groupBy(*same).agg(F.min("id").alias("first"))
    members = with_words.select("id", *same).join(first, same).select("id", "first").distinct().checkpoint()
    shared = regions(with_words.join(members.where("id = first").select("id"), "id", "left_semi"))

    leads = shared.groupBy("region").agg(F.min_by("id", F.xxhash64("region", "id")).alias("lead"))
    stars = shared.join(leads, "region").where("id != lead")
    stars = stars.select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct()
    links = linked(stars, texts, signed, words, percent)

    grouped = shared.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = grouped.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = grouped.join(parts.where("low < high").select("region"), "region", "left_semi")
    links = links.union(linked(plausible_pairs(apart, signed, percent), texts, signed, words, percent))

    named = members.join(components(links).withColumnRenamed("id", "first"), "first", "left")
    named = named.groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component"))
    found = signed.select("id", "n_shingles").join(named, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.equal_null("id", "component_id").alias("kept"))
