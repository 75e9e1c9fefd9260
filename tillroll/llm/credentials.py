"""Finding and removing credentials in texts, with parts of one credential linked across a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_work_dir

#: By kind, in the order of reports: what to look for, the group whose length counts, and its least length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Too common to report alone.
WEAK = {
    "secret": (r"(?<![A-Za-z0-9+/_-])(?=[^a-z]{0,39}[a-z])(?=[^A-Z]{0,39}[A-Z])(?=[^0-9]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "endpoint": (r"""\b[a-z][a-z0-9+.-]{1,20}://[^\x00-\x20"'<>]{4,}""", 0, 8),
}
#: The parts that make a weak candidate of this kind worth reporting.
COMPLEMENTS = {"secret": ["access"], "endpoint": ["access", "assign"]}
KINDS = {**STRONG, **WEAK}
_ANY = r"AKIA[A-Z0-9]{12}|[0-9a-f]{32}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"


def _text(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _matches(kind: str) -> Column:
    """The matches of one kind in a text: the characters before each since the last one, its length, and if it counts.

    Splitting a text at a pattern gives what lies between its matches, so their
    positions follow from lengths alone.
    """
    pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    return F.transform(
        F.arrays_zip(F.split("text", pattern, -1).alias("gap"), found.alias("found"), counted.alias("counted")),
        lambda m: F.struct(
            F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("length"), (F.length(m["counted"]) >= least).alias("counts")
        ),
    )


def credential_spans(documents: DataFrame, scope: int = 300) -> DataFrame:
    """Every credential found: ``doc_id, text_hash, kind, start, end`` in characters, end exclusive.

    Strong kinds count by themselves. A bare key-like word or an address
    counts only within ``scope`` characters of a part that complements it (see
    ``COMPLEMENTS``): starts are dealt into cells of that width, and candidates
    join the parts in their own and the adjacent cells.
    """
    shared_work_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), _text().alias("text")).where(F.col("text").rlike(_ANY))
    own = ["doc_id", "text_hash", "kind"]
    each = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array(*map(_matches, KINDS))).alias("matches"))
    each = each.select("doc_id", "text_hash", F.posexplode("matches").alias("place", "match"))
    each = each.where("match.length IS NOT NULL").select("doc_id", "text_hash", "place", "match.*").distinct()
    each = each.checkpoint()  # a few numbers per match, read three times below, so that texts are searched once
    so_far = Window.partitionBy(*own).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = each.select(*own, (end - F.col("length")).alias("start"), end.alias("end"), "counts").where("counts").drop("counts")
    parts = spans.where(F.col("kind").isin(*STRONG)).select(
        F.col("doc_id").alias("part_doc"), F.col("text_hash").alias("part_hash"), F.col("kind").alias("part"), F.col("start").alias("part_start"),
        F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.floor(F.col("start") / scope) + step)).alias("cell"),
    )
    complements = [(F.col("kind") == kind) & F.col("part").isin(*others) for kind, others in COMPLEMENTS.items()]
    linked = spans.where(F.col("kind").isin(*WEAK)).join(
        parts,
        F.col("doc_id").eqNullSafe(F.col("part_doc")) & (F.col("text_hash") == F.col("part_hash"))
        & (F.floor(F.col("start") / scope) == F.col("cell"))
        & (F.abs(F.col("start") - F.col("part_start")) <= scope) & (complements[0] | complements[1]),
        "left_semi",
    )
    return spans.where(F.col("kind").isin(*STRONG)).union(linked)


def _by_text(spans: DataFrame) -> DataFrame:
    """All spans of a text in order of start, then kind."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind")))
    return spans.groupBy(F.col("doc_id").alias("found_doc"), F.col("text_hash").alias("found_hash")).agg(listed.alias("found"))


def credential_report(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists all spans as kind:start:end, joined by commas;
    ``base_sha256`` is the SHA-256 of that list without the linked weak
    candidates. Null texts count as empty; repeated rows and rows without an id
    each get a row. An empty table gives an empty result.
    """
    found = F.coalesce("found", F.array().cast("array<struct<start:long,order:long,end:long,kind:string>>"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strong = F.filter("found", lambda s: s["kind"].isin(*STRONG))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    keys = documents.select(F.col("doc_id").cast("long"), F.xxhash64(_text()).alias("own_hash"))
    matched = F.col("doc_id").eqNullSafe(F.col("found_doc")) & (F.col("own_hash") == F.col("found_hash"))
    return keys.join(_by_text(credential_spans(documents)), matched, "left").withColumn("found", found).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def without_credentials(documents: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """The documents with every credential span replaced by ``mark``; other columns stay, ``n_chars`` follows the text.

    Only documents that may hold credentials are shuffled.
    """
    suspect = _text().rlike(_ANY)
    spans = _by_text(credential_spans(documents)).withColumn(
        "found", F.transform("found", lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end")))
    )
    # The documents' own columns stay inside one column, so that none can clash with those of the spans.
    text, n_chars = F.col("row.text"), F.col("row.n_chars")
    own = F.col("row.doc_id").eqNullSafe(F.col("found_doc")) & (F.xxhash64(_text("row.text")) == F.col("found_hash"))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = lambda done, span: F.struct(
        F.when(span["start"] < done["at"], done["text"])
        .otherwise(F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))).alias("text"),
        F.greatest(done["at"], span["end"]).alias("at"),
    )
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    cleaned = documents.where(suspect).select(F.struct("*").alias("row")).join(spans, own, "left")
    cleaned = cleaned.select("row", F.when(F.col("found").isNull(), text).otherwise(F.aggregate("found", begin, cut, rest)).alias("new"), "found")
    new = {"text": F.col("new")}
    if "n_chars" in documents.columns:
        length = F.length("new").cast(documents.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("found").isNull(), n_chars).otherwise(length)
    columns = [new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns]
    return documents.where(~suspect).union(cleaned.select(*columns))
