"""Ranked search by weighted terms: which documents fit each of a set of short texts best."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import portions
from tillroll.session import shared_work_dir

#: Every byte of a term as it counts (letters, digits, all beyond ASCII; A-Z as a-z), any other byte as a space.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Bytes split into terms at once, and bytes of items searched for in one pass over the documents.
PIECE, ITEMS = 1 << 22, 1 << 24
POSTINGS = "id long, size long, terms array<int>, counts array<int>"


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    text, at = text.translate(TERM_BYTES), 0
    while at < len(text):
        cut = text.find(b" ", at + PIECE)
        cut = len(text) if cut < 0 else cut
        yield text[at:cut].split()
        at = cut


def counted_terms(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which terms of the vocabulary it holds how often."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, width = shared.value.get, len(shared.value)
        for batch in portions(batches):
            sizes, held = np.zeros(batch.num_rows, np.int64), [np.zeros(0, np.int64)]
            for row, text in enumerate(batch["text"].to_pylist()):
                for terms in text_terms(text or b""):
                    sizes[row] += len(terms)
                    found = np.fromiter(map(number, terms, repeat(-1)), np.int64, len(terms))
                    held.append(found[found >= 0] + row * width)
            held, counts = np.unique(np.concatenate(held), return_counts=True)
            ends = np.searchsorted(held, np.arange(batch.num_rows + 1) * width).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (held % max(width, 1), counts)]
            yield pa.record_batch([batch["id"], pa.array(sizes), *lists], ["id", "size", "terms", "counts"])

    return texts.mapInArrow(counted, POSTINGS)


@dataclass
class Shard:
    """An inverted index of some documents: per term the documents that hold it and what it adds to their scores."""

    ids: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    gains: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int) -> Shard:
        terms, counts = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
        rows = np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets.to_numpy()))
        damping = 10 + 90 * batch["size"].to_numpy() * documents // max(total, 1)
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[rows]))
        order = np.argsort(terms, kind="stable")
        starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        rows, gains, most = rows[order], gains[order], np.zeros(len(weights), np.int64)
        held = np.diff(starts) > 0
        if held.any():
            most[held] = np.maximum.reduceat(gains, starts[:-1][held])
        return cls(batch["id"].to_numpy(), starts, rows, gains, most)

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for these terms, which stand rarest first.

        A document gets an accumulator when a term first finds it. Once all
        terms still to come add up to less than the kth partial score, or than
        ``least``, a document without one cannot be among the best any more, so
        from then on terms only add to the scores that exist.
        """
        scores, found, creating = np.zeros(len(self.ids), np.int64), np.zeros(0, np.int64), True
        for term, left in zip(terms, np.cumsum(self.most[terms][::-1])[::-1], strict=True):
            rows, gains = (x[self.starts[term] : self.starts[term + 1]] for x in (self.rows, self.gains))
            if creating:
                kth = np.partition(scores[found], -k)[-k] if len(found) >= k else 0
                creating = left >= max(kth, least)
            if creating:
                scores[rows] += gains
                found = np.flatnonzero(scores)
            elif len(rows) and len(found):
                at = np.minimum(np.searchsorted(rows, found), len(rows) - 1)
                scores[found] += np.where(rows[at] == found, gains[at], 0)
        order = np.lexsort((self.ids[found], -scores[found]))[:k]
        return self.ids[found[order]], scores[found[order]]


def _search(texts: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    """The best documents for a bounded set of items."""
    context = texts.sparkSession.sparkContext
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*items.values())))}
    postings = counted_terms(texts, vocabulary).checkpoint()
    documents, total = postings.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding]
    wanted = {item: np.array([vocabulary[t] for t in terms], np.int64) for item, terms in items.items()}
    wanted = {item: terms[np.lexsort((terms, holding[terms]))] for item, terms in wanted.items()}
    shared = context.broadcast((np.array(weights, np.int64), wanted))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in wanted}
        for batch in batches:
            shard = Shard.of(batch, weights, documents, total)
            for item, terms in wanted.items():
                ids, scores = best[item]
                more_ids, more = shard.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more])
                order = np.lexsort((ids, -scores))[:k]
                best[item] = ids[order], scores[order]
        for item, (ids, scores) in best.items():
            yield pa.record_batch(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"]
            )

    return postings.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(searched, "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for every item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z. A term weighs more the fewer documents hold it, counts for more the
    oftener a document holds it, and for less in a long document. Only scores
    above 0 are returned, equal ones by ascending ``doc_id``.

    One pass counts the items' terms in every document. Each task then indexes
    its documents and scores them term by term, the rarest first, in a limited
    set of accumulators (see ``Shard.best``); the tasks' best are merged. Items
    are read in blocks of bounded size, each with its own pass.

    Null and empty texts have no terms. Rows that share an ``item_id``, null
    included, are one item with all their terms. Repeated documents are ranked
    each; those without a ``doc_id`` count in the weights, but are not ranked.
    """
    shared_work_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").cast("binary").alias("text"))
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text"))
    blocks = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEMS))
    found = None
    for block in range(blocks):
        terms: dict[int | None, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, set()).update(*text_terms(bytes(text or b"")))
        part = _search(texts, terms, k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
