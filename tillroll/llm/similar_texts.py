"""Similarity join of texts by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import portions
from tillroll.llm.components import components
from tillroll.llm.shingles import mixed, shingle_sets
from tillroll.session import shared_work_dir

SLOTS = 1 << 19
PARITY_BITS = 1024
#: In large sets, frequent shingles are paired within as many classes.
CLASSES = 16
#: Least and greatest number of shingles, and the classes that frequent ones are paired in; 0: not paired.
BANDS = [(0, 12, 0), (12, 1000, 1), (1000, float("inf"), CLASSES)]
#: Up to so many ids are sent to every task, which spares a shuffle of all texts.
IDS_SENT = 1_000_000
SIGNED = "id long, n_shingles long, low long, high long, parity binary, signatures array<long>, places array<int>"


def shingle_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a shingle, counted over all texts in a table of fixed size.

    Shingles that share a slot share a count. That only affects how early a
    shingle is looked at, never which texts match.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in portions(batches):
            sets = shingle_sets(batch["text"].to_pylist(), words)
            counts += np.bincount(slot(np.concatenate(sets)), minlength=SLOTS)
        yield pa.record_batch([pa.array([counts.astype("<u4").tobytes()], pa.binary())], ["counts"])

    tables = texts.select("text").mapInArrow(counted, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, "<u4"))
    return tables.treeAggregate(np.zeros(SLOTS, np.int64), np.add, np.add)


def slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def signatures(shingles: np.ndarray, order: np.ndarray, frequent: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of which any two similar sets share one, and each one's place in the set's order.

    Shingles stand in order of frequency, rarest first. Two sets as similar as
    asked share a shingle within their first ``n - ceil(n * percent / 100) + 1``.
    If these are all rare in one of the sets, the shared one is rare, so rare
    shingles are signatures by themselves. Else both prefixes reach the frequent
    ones; longer by one shingle per class they share one more per class, which
    means a rare shingle or two frequent ones of one class. So frequent
    shingles are signatures in pairs, within one class or, in large sets where
    that makes too many pairs, within one of ``CLASSES``.

    Two sets share nothing before their first common signature, except for one
    frequent shingle in each other class. The places are lowered by that much,
    so no more than ``n - place`` shingles can be common.
    """
    n = len(shingles)
    rank = order[slot(shingles)]
    by_rank = np.argsort(rank, kind="stable")
    prefix = n - -(-percent * n // 100) + 1
    rare = int((rank[by_rank[:prefix]] < frequent).sum())
    found, places = [shingles[by_rank[:rare]]], [np.arange(rare)]
    if rare < prefix:
        for number, (low, high, classes) in enumerate(BANDS):
            # A similar set may lie in the next band up, so a set counts for that one, too.
            if not low * percent / 100 <= n < high:
                continue
            common = shingles[by_rank[rare : prefix + classes]]
            if not classes:
                found.append(common)
                places.append(np.arange(rare, prefix))
                continue
            kind = common % np.uint64(classes)
            first, second = np.array(list(combinations(range(len(common)), 2)), np.int64).reshape(-1, 2).T
            alike = kind[first] == kind[second]
            first, second = first[alike], second[alike]
            found.append(mixed(common[first] * np.uint64(2 * number + 1) + common[second]))
            places.append(first + rare - (classes - 1))
    return np.concatenate(found), np.concatenate(places)


def signed_texts(texts: DataFrame, words: int, order: Broadcast, frequent: int, percent: int) -> DataFrame:
    """Size, a 128-bit hash, parity bits and signatures of every text's shingle set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = shingle_sets(batch["text"].to_pylist(), words)
            own = [signatures(s, order.value, frequent, percent) if len(s) else (s, s) for s in sets]
            parity = [np.packbits(np.bincount((s % PARITY_BITS).astype(int), minlength=PARITY_BITS) & 1).tobytes() for s in sets]
            hashes = np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in own)]).view(np.int64)
            places = np.concatenate([np.zeros(0, np.int64), *(x for _, x in own)]).astype(np.int32)
            ends = np.cumsum([0, *(len(x) for x, _ in own)]).astype(np.int32)
            sums = [np.array([s.sum(dtype=np.uint64) for s in x], np.uint64).view(np.int64) for x in (sets, [mixed(s + np.uint64(1)) for s in sets])]
            columns = [batch["id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), pa.array(parity, pa.binary())]
            columns += [pa.ListArray.from_arrays(ends, hashes), pa.ListArray.from_arrays(ends, places)]
            yield pa.record_batch(columns, [column.split()[0] for column in SIGNED.split(", ")])

    return texts.mapInArrow(signed, SIGNED)


def linked(pairs: DataFrame, texts: DataFrame, parities: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are as similar as asked.

    Parity bits come first: sets differ in at least as many shingles as their
    bits do. What passes is compared shingle by shingle.
    """

    @F.pandas_udf("boolean")
    def may_be(x: pd.Series, y: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        bits = [np.frombuffer(b"".join(part), np.uint64).reshape(len(part), -1) for part in (x, y)]
        differ = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1)
        return pd.Series((100 + percent) * differ.astype(int) <= (100 - percent) * (n + m).to_numpy())

    @F.pandas_udf("boolean")
    def are(x: pd.Series, y: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(x, y, strict=True))
        shared = ((len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sets)
        return pd.Series([100 * both >= percent * (total - both) for both, total in shared], dtype=bool)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), words)]
            yield pa.record_batch([batch["id"], pa.array(sets, pa.binary())], ["id", "set"])

    of = lambda table, side: table.select(*(F.col(c).alias(f"{side}_{c}") for c in table.columns))
    parities = parities.select("id", "parity", "n_shingles")
    near = pairs.join(of(parities, "a"), F.col("a") == F.col("a_id")).join(of(parities, "b"), F.col("b") == F.col("b_id"))
    near = near.where(may_be("a_parity", "b_parity", "a_n_shingles", "b_n_shingles")).select("a", "b").distinct().checkpoint()
    wanted = near.select(F.col("a").alias("id")).union(near.select("b")).distinct().checkpoint()
    wanted = F.broadcast(wanted) if wanted.count() <= IDS_SENT else wanted
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(listed, "id long, set binary").checkpoint()
    sets_a, sets_b = of(sets, "a"), of(sets, "b")
    compared = near.join(sets_a, F.col("a") == F.col("a_id")).join(sets_b, F.col("b") == F.col("b_id"))
    return compared.where(are("a_set", "b_set")).select("a", "b").distinct().checkpoint()


def similar_documents(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents by links between similar texts: ``doc_id, n_shingles, component_id``.

    A text's set is its distinct shingles of ``words`` words, with A-Z as a-z.
    Two documents link when their sets' Jaccard similarity is at least
    ``percent`` percent. ``component_id`` is the smallest id reachable by links.

    Equal sets are handled as one. Candidates share a signature (see
    ``signatures``). In each signature's group all members are first compared
    with one of them, the one that meets the signature earliest, which in a
    group of near copies is the text they derive from. Only pairs that this
    leaves in different components are compared after that, so a group of near
    copies costs far fewer comparisons than it has pairs, and no link between
    components is missed.

    Null, empty and blank texts have no shingles and stand alone. Repeated rows
    each get a row; an id with several texts links by any of them. Rows without an id link with nothing and have no component.
    Shingles are compared by 64-bit hashes. An empty table gives an empty result.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must lie between 50 and 100, not {percent}")
    spark = documents.sparkSession
    shared_work_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    counts = shingle_frequencies(texts, words)
    order = np.round(2000 * np.log2(1 + counts)).astype(np.uint16)
    frequent = int(2000 * np.log2(64 + 4 * counts.mean()))
    signed = signed_texts(texts, words, spark.sparkContext.broadcast(order), frequent, percent).checkpoint()

    same = ["n_shingles", "low", "high"]
    with_words = signed.where("id IS NOT NULL AND n_shingles > 0")
    first = with_words.groupBy(*same).agg(F.min("id").alias("first"))
    members = with_words.select("id", *same).join(first, same).select("id", "first").distinct().checkpoint()
    kept = with_words.join(members.where("id = first").select("id"), "id", "left_semi")
    each = F.inline(F.arrays_zip(F.col("signatures").alias("signature"), F.col("places").alias("place")))
    rows = kept.select("id", F.col("n_shingles").alias("n"), each)

    lead = F.min(F.struct("place", "id", "n")).alias("lead")
    leads = rows.groupBy("signature").agg(lead, F.count("*").alias("rows")).where("rows > 1").drop("rows")
    shared = rows.join(leads, "signature").checkpoint()

    def could_match(n: str, place: str, other_n: str, other_place: str) -> Column:
        """Whether enough shingles are left if this is the first signature that two sets share."""
        most = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
        return (100 + percent) * most >= percent * (F.col(n) + F.col(other_n))

    with_lead = shared.select("id", "n", "place", *(F.col(f"lead.{c}").alias(f"lead_{c}") for c in ("id", "n", "place")))
    stars = with_lead.where((F.col("id") != F.col("lead_id")) & could_match("n", "place", "lead_n", "lead_place"))
    stars = stars.select(F.col("lead_id").alias("a"), F.col("id").alias("b")).distinct()
    star_links = linked(stars, texts, signed, words, percent)

    found = components(star_links)
    grouped = shared.drop("lead").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = grouped.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_rows = grouped.join(parts.where("low < high").select("signature"), "signature", "left_semi").checkpoint()
    other = open_rows.select("signature", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "place", "component")))
    across = open_rows.join(other, "signature").where(
        (F.col("component") < F.col("other_component")) & could_match("n", "place", "other_n", "other_place")
    )
    across = across.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    links = star_links.union(linked(across, texts, signed, words, percent))

    found = components(links).withColumnRenamed("id", "first")
    named = members.join(found, "first", "left").groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    return (
        signed.select("id", "n_shingles").join(named, "id", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )
