"""Finding licence notices: a trained classifier names the family of every paragraph, usual wordings confirm it."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import portions
from tillroll.llm.shingles import mixed, word_hashes

_LICENCE = "licen[sc]es?"
#: By licence: the words that name it or open its text, names that notices use for it, and usual wordings beside ``FRAMES``.
#: Words are lower-case and stand one space apart, without punctuation.
LICENCES = {
    "agpl": (
        rf"(?:gnu )?affero (?:general public {_LICENCE}|gpl)|(?:gnu )?agpl",
        ["gnu affero general public license", "gnu affero general public license version 3", "agpl 3 0"], [],
    ),
    "lgpl": (
        rf"(?:gnu )?(?:lesser|library) (?:general public {_LICENCE}|gpl)|(?:gnu )?lgpl",
        ["gnu lesser general public license", "gnu lesser general public license version 2 1", "gnu library general public license", "lgpl 3 0"], [],
    ),
    "gpl": (
        rf"(?:gnu )?general public {_LICENCE}|(?:gnu )?gpl",
        ["gnu general public license", "gnu general public license version 3", "gnu general public license version 2", "gpl 3 0"],
        ["you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
         "gnu general public license version 3 29 june 2007 copyright c 2007 free software foundation",
         "gnu general public license version 2 june 1991 copyright c 1989 1991 free software foundation"],
    ),
    "apache": (
        rf"apache (?:software )?{_LICENCE}|apache(?= v?[0-9])",
        ["apache license version 2 0", "apache 2 0", "apache software license version 1 1"],
        ["licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
         "apache license version 2 0 january 2004 http www apache org"],
    ),
    "mpl": (rf"mozilla public {_LICENCE}|mpl", ["mozilla public license version 2 0", "mozilla public license v 2 0", "mpl 2 0"], [
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ]),
    "epl": (rf"eclipse public {_LICENCE}|epl", ["eclipse public license version 2 0", "epl 2 0"], [
        "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
    ]),
    "mit": (
        rf"(?:mit|expat|x11) {_LICENCE}|(?:(?<=identifier )|(?<=licen[sc]e )|(?<=under )|(?<= or )|(?<= and ))mit|permission is hereby granted free of charge",
        ["mit license", "mit"],
        ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    ),
    "isc": (
        rf"isc {_LICENCE}|(?:(?<=identifier )|(?<=licen[sc]e )|(?<=under )|(?<= or )|(?<= and ))isc|permission to use copy modify and (?:or )?distribute this software",
        ["isc license", "isc"],
        ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    ),
    "bsd": (
        rf"(?:bsd )?(?:[0-9]|two|three|four) clause bsd(?: {_LICENCE})?|bsd (?:[0-9]|two|three|four) clause(?: {_LICENCE})?|bsd {_LICENCE}|redistribution and use in source and binary forms",
        ["bsd 3 clause license", "bsd 2 clause license", "bsd license", "bsd 3 clause"],
        ["redistribution and use in source and binary forms with or without modification are permitted"],
    ),
    "cc0": (r"cc0|creative commons (?:cc0|zero)", ["cc0 1 0", "creative commons zero"], []),
    "cc": (
        r"(?:cc by|creative commons attribution)(?: nc| non ?commercial)?(?: sa| nd| share ?alike| no ?deriv\w*)?",
        ["cc by nc 4 0", "cc by 4 0", "cc by sa 4 0", "creative commons attribution 4 0 international license",
         "creative commons attribution noncommercial 4 0 international license", "creative commons attribution sharealike 3 0 unported license"], [],
    ),
    "unlicense": (r"unlicense|free and unencumbered software released into the public domain", ["unlicense"], [
        "this is free and unencumbered software released into the public domain",
    ]),
    "all-rights-reserved": (r"all rights (?:are )?reserved", [], ["all rights reserved", "copyright by the authors all rights reserved"]),
}
#: A notice of some licence, known or not, with the licence's name.
OTHER = re.compile(
    r"\b(?:(?:licensed|released|distributed|published|available|provided|used) under|it under|(?:covered|governed) by|subject to) "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
    rf"(?P<name>(?!(?:{_LICENCE}|the|same|following|above) )(?:(?!(?:under|an?|its|his|her|their|our|this|that|is|are|was|where|which|see|with|on|at|in) )\w+ ){{1,8}}?{_LICENCE})\b"
    r"|\blicense identifier (?P<id>\w+(?: [0-9]+)*)"
)
FAMILIES = [*LICENCES, "unknown"]
FRAMES = [
    *(f"{verb} under {rest}{{}}" for verb in ("licensed", "released", "distributed", "published", "available", "provided", "used", "it")
      for rest in ("", "the ", "a ", "the terms of the ")),
    "covered by the {}", "governed by the {}", "subject to the {}", "subject to the terms of the {}", "spdx license identifier {}",
    "license {}", "{} copyright",
]
NAMED = re.compile("|".join(rf"(?P<{family.replace('-', '_')}>\b(?:{words}))(?![a-uw-z])" for family, (words, _, _) in LICENCES.items()))
#: Licences that come in versions; the number may follow after a few words, or stand before the name.
VERSIONED = {"agpl", "lgpl", "gpl", "apache", "mpl", "epl", "cc", "cc0"}
_NUMBER = r"([0-9])(?: ([0-9]))?\b"
AFTER = re.compile(rf" ?v?(?: ?){_NUMBER}|(?:(?! version | v ?[0-9]| licen[sc]e[sd] | \w*pl | apache | mit | bsd | or the ) \w+){{0,10}}? (?:version |v ?){_NUMBER}")
BEFORE = re.compile(rf"(?:version |v){_NUMBER}(?: \w+)? of (?:the )?$")
#: Between two licences that one notice names together, as in "apache 2 0 or mit".
JOINED = re.compile(r" (?:license |version |v?[0-9]+ |only |or later )*(?:or|and) (?:the )?")
#: After a name: the sentence only points to the text of a licence that a notice before it grants.
POINTER = re.compile(" for more details| along with this")
FEATURES = 1 << 15
#: The classifier looks at paragraphs of so many words, one beginning every ``STEP`` words, however the lines are wrapped.
PARAGRAPH, STEP = 16, 4
#: A paragraph may name several families; each must be at least this likely beside the likeliest.
RIVAL = 0.02
WORD = re.compile(r"[^\W_]+")


def features(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all paragraphs in a row, and where each paragraph's begin (and the last ends)."""
    hashes, bounds = word_hashes(paragraphs)
    counts = np.diff(bounds)
    paragraph = np.repeat(np.arange(len(counts)), counts)
    pairs = np.flatnonzero(paragraph[:-1] == paragraph[1:])
    both = np.concatenate([hashes, mixed(hashes[pairs] * np.uint64(3) + hashes[pairs + 1])])
    owner = np.concatenate([paragraph, paragraph[pairs]])
    order = np.argsort(owner, kind="stable")
    return (both[order] % np.uint64(FEATURES)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(counts) + 1))


@dataclass
class LicenceModel:
    """Log odds of each family, and of none (last), as sums over a paragraph's features."""

    weights: np.ndarray
    temperature: float = 1.0

    def raw(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(bounds) - 1, self.weights.shape[1]))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            for column in range(sums.shape[1]):  # one by one, which takes less memory
                sums[full, column] = np.add.reduceat(self.weights[:, column].take(found), bounds[full])
        return sums / np.sqrt(np.maximum(np.diff(bounds), 1))[:, None]

    def paragraphs(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's paragraphs in order, with the probability of every class."""
        hashes, bounds = word_hashes(texts)
        lengths = np.diff(bounds)
        several = np.where(lengths > 0, 1 + -(-np.maximum(lengths - PARAGRAPH, 0) // STEP), 0)
        last = np.cumsum(several)
        starts = np.repeat(bounds[:-1], several) + STEP * (np.arange(several.sum()) - np.repeat(last - several, several))
        ends = np.minimum(starts + PARAGRAPH, np.repeat(bounds[1:], several))
        words = (hashes % np.uint64(FEATURES)).astype(np.int32)
        both = (mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(FEATURES)).astype(np.int32)
        sums = np.zeros((len(starts), self.weights.shape[1]))
        for column, weights in enumerate(self.weights.T):
            for found, stops in ((words, ends), (both, ends - 1)):
                running = np.concatenate([np.zeros(1), np.cumsum(weights.take(found))])
                sums[:, column] += running[stops] - running[starts]
        chances = softmax(sums / np.sqrt(np.maximum(2 * (ends - starts) - 1, 1))[:, None] / self.temperature)
        return np.split(chances, last[:-1])


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class Notice:
    """A place that names a licence: its line, the licence, the name's first word and the one after it, and how well a usual wording matches."""

    line: int
    family: str
    licence: str
    first: int
    last: int
    match: float


def plain(text: str) -> str:
    """A text's words in lower case, one space apart; punctuation, comment marks and line ends are gone."""
    return " ".join(WORD.findall(text)).lower()


def pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:], strict=False))


def template_match(words: list[str], first: int, last: int, family: str) -> float:
    """The largest share of a usual wording's word pairs found where it would stand around a name.

    The name is ``words[first:last]``. Where a wording fits any licence, the name's own word pairs do not count.
    """
    name, inside, found = " ".join(words[first:last]), pairs(words[first:last]), []
    frames = [(frame.format(name), inside) for frame in FRAMES if family != "all-rights-reserved"]
    for template, known in frames + [(text, set()) for text in LICENCES.get(family, ("", [], []))[2]]:
        own = template.split()
        at = template.find(name) if name in template else NAMED.search(template).start()
        begin = first - template.count(" ", 0, at)
        low, high = max(0, begin - 3), begin + len(own) + 3 + len(own) // 4
        asked = pairs(own) - known
        found.append(len(pairs(words[low:high]) & asked) / len(asked))
    return max(found)


def exact_licence(family: str, text: str, start: int, end: int) -> str:
    """The licence with its version or variant, as far as the words at ``text[start:end]`` and around them tell."""
    name = text[start:end]
    if family == "bsd":
        if number := re.search("[0-9]|two|three|four", name):
            return f"bsd-{dict(two=2, three=3, four=4).get(number[0], number[0])}-clause"
        rest = text[end : end + 1500]
        if "redistribution and use" in name and "redistributions in binary form" in rest:
            return "bsd-3-clause" if "neither the name" in rest else "bsd-2-clause"
        return family
    if family == "cc":
        family = "cc-by" + "-nc" * bool(re.search(r" nc\b| non ?comm", name)) + "-sa" * bool(re.search(r" sa\b| share", name))
        family += "-nd" * bool(re.search(r" nd\b| no ?deriv", name))
    elif family not in VERSIONED:
        return family
    number = AFTER.match(text, end) or BEFORE.search(text[max(0, start - 40) : start])
    digits = [d for d in number.groups() if d] if number else []
    return f"{family}-{digits[0]}.{digits[1] if len(digits) > 1 else 0}" if digits else family


def surroundings(joined: str, chosen: np.ndarray) -> list[tuple[int, int]]:
    """Where the chosen paragraphs of a plain text, with as many words again on either side, begin and end."""
    starts, spans = np.cumsum([0, *(len(word) + 1 for word in joined.split(" "))]).tolist(), []
    for first in (chosen * STEP).tolist():
        low, high = starts[max(0, first - PARAGRAPH)], starts[min(len(starts) - 1, first + 2 * PARAGRAPH)] - 1
        if spans and low <= spans[-1][1]:
            low = spans.pop()[0]
        spans.append((low, high))
    return spans


def worded_notices(text: str, joined: str, match: float, spans: list[tuple[int, int]] | None = None) -> list[Notice]:
    """Every place in a text, or in these ``spans`` of it, that names a licence in a usual wording.

    ``joined`` is the text made ``plain``, which the spans refer to.
    """
    every = lambda pattern: (m for span in spans or [(0, len(joined))] for m in pattern.finditer(joined, *span))
    places = [(*m.span(), m.lastgroup.replace("_", "-")) for m in every(NAMED) if not POINTER.match(joined, m.end())]
    begins, ends = [start for start, _, _ in places], [end for _, end, _ in places]
    known = lambda start, end: (before := bisect_left(begins, end)) > 0 and ends[before - 1] > start
    places += [(*m.span(m.lastgroup), "unknown") for m in every(OTHER) if not known(*m.span())]
    if not places:
        return []
    words, starts, notices = joined.split(" "), [m.start() for m in WORD.finditer(text)], []
    first = line = at = seen = before = 0
    alike = 0.0
    for start, end, family in sorted(places):
        first, at = first + joined.count(" ", at, start), start
        line, seen = line + text.count("\n", seen, starts[first]), starts[first]
        last = first + joined.count(" ", start, end) + 1
        if not (alike >= match and JOINED.fullmatch(joined, before, start)):  # else the wording of the licence before holds for both
            alike = template_match(words, first, last, family)
        before = end
        if alike >= match:
            notices.append(Notice(line, family, exact_licence(family, joined, start, end), first, last, alike))
    return notices


def probability(chances: np.ndarray, notice: Notice) -> float:
    """That of the notice's family rather than no licence, in the paragraph around its name where it is highest.

    It is 0 where the classifier finds other families far likelier.
    """
    around = chances[max(0, -(-(notice.last - PARAGRAPH) // STEP)) : notice.first // STEP + 1]
    around = around if len(around) else chances[-1:]
    own = around[:, FAMILIES.index(notice.family)]
    return float((own / (own + around[:, -1]) * (own >= RIVAL * around[:, :-1].max(axis=1))).max())


#: Names of all licences in the table.
KNOWN = [name for _, names, _ in LICENCES.values() for name in names]


def train(others: list[str], rounds: int = 50, copies: int = 150, seed: int = 0) -> LicenceModel:
    """Fit on ``copies`` varied templates of each family and on ``others``, words without a licence.

    Licences that are not in the table have made-up names. Some templates name
    a second licence besides. Varied templates lose some words and gain some
    from ``others`` around them. A fifth of all examples sets the temperature
    that makes the probabilities, that of no licence included, fit what was
    held back.
    """
    rng, examples, labels = np.random.default_rng(seed), list(others), [len(FAMILIES)] * len(others)
    spare = " ".join(others[:500]).split() or ["the"]
    for label, family in enumerate(FAMILIES):
        _, names, texts = LICENCES.get(family, ("", [f"{a} {b} license" for a, b in rng.choice(spare, (copies, 2))], []))
        texts = texts if family in LICENCES else [f"spdx license identifier {a} {b} {c}" for a in spare[:20] for b, c in [rng.integers(0, 5, 2)]]
        templates = [frame.format(name) for name in names for frame in FRAMES] + texts * max(1, len(names))
        templates += [frame.format(f"{a} or {b}") for name in names for frame in FRAMES for a, b in [rng.permutation([name, rng.choice(KNOWN)])]]
        for number in rng.permutation(max(copies, len(templates)))[:copies]:
            words = [w for w in templates[number % len(templates)].split() if rng.random() > 0.08]
            at = rng.integers(0, max(1, len(words) - PARAGRAPH + 1))
            words = words[at : at + PARAGRAPH]
            before, after = np.diff([0, *np.sort(rng.integers(0, PARAGRAPH - len(words) + 1, 2))])
            examples.append(" ".join([*rng.choice(spare, before), *words, *rng.choice(spare, after)]))
            labels.append(label)
    y, held = np.eye(len(FAMILIES) + 1)[labels], rng.random(len(labels)) < 0.2
    fit, check = (features([e for e, h in zip(examples, held, strict=True) if h == part]) for part in (False, True))
    model, target = LicenceModel(np.zeros((FEATURES, y.shape[1]), order="F")), y[~held]
    counts = np.diff(fit[1])
    scale, owner = 1 / np.sqrt(np.maximum(counts, 1)), np.repeat(np.arange(len(counts)), counts)
    share = 1 / np.maximum(target.sum(axis=0), 1)  # every class weighs the same
    for _ in range(rounds):
        missing = target - softmax(model.raw(*fit))
        if (missing * target).sum(axis=1).mean() < 0.005:
            break  # nearly all examples have their class
        error = np.asfortranarray(missing * (target @ share * scale)[:, None])
        for column in range(y.shape[1]):
            model.weights[:, column] += 20 * np.bincount(fit[0], error[:, column].take(owner), FEATURES)
        model.weights *= 0.999
    raw = model.raw(*check)
    loss = lambda t: -np.log((softmax(raw / t) * y[held]).sum(axis=1) + 1e-12).mean()
    return LicenceModel(model.weights, min((0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0), key=loss))


def licence_notices(documents: DataFrame, sample: int = 5_000, least: float = 0.5, match: float = 0.6) -> DataFrame:
    """Every licence notice: ``doc_id, paragraph, licence, probability, match``.

    The classifier reads every text in overlapping paragraphs of ``PARAGRAPH``
    words, without comment marks and however the lines are wrapped, and names
    the licence families that are there with at least probability ``least``
    rather than no licence. A usual wording then has to confirm each of them:
    at least ``match`` of its word pairs must stand around the licence's name.
    ``paragraph`` is the line, counted from 0, on which that name or the opening
    of the licence's text begins. The words there also tell the version; a
    notice that states none is reported without, and one of a licence not in
    ``LICENCES`` as "unknown". What no licence looks like is learned from at most
    ``sample`` lines of the documents, chosen by hash, that resemble no notice.

    Null, empty and blank texts have no notices; repeated rows and rows
    without an id are reported like any other. An empty table gives an empty
    result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # One line of a document, for as many documents as needed, gives the examples. A hash orders the documents and
    # leaves a few times more than are needed, so that tasks send the driver few lines however many there are.
    order, parts = F.xxhash64("doc_id", "text"), 1 << 40
    few = F.pmod(order, F.lit(parts)) < int(min(1, 4 * sample / max(documents.count(), 1)) * parts)
    lines = texts.where(F.col("text").isNotNull() & few).select(
        order.alias("order"), F.element_at(F.split("text", "\n"), -1).substr(1, 2000).alias("line")
    )
    others = [row.line for row in lines.orderBy("order", "line").limit(sample).collect()]
    others = [plain(line) for line in others if not worded_notices(line, plain(line), match / 2)]
    model = train([" ".join(part) for line in others for at in (0, PARAGRAPH) if (part := line.split()[at : at + PARAGRAPH])])
    columns = ["doc_id", "paragraph", "licence", "probability", "match"]
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 500, 1 << 22):
            ids, texts_of, rows = batch["doc_id"].to_pylist(), [text or "" for text in batch["text"].to_pylist()], {}
            joined = [plain(text) for text in texts_of]
            for row, chances in enumerate(model.paragraphs(joined)):
                likely = np.flatnonzero((chances[:, :-1] >= least * (chances[:, :-1] + chances[:, -1:])).any(axis=1))
                if not len(likely):
                    continue
                for n in worded_notices(texts_of[row], joined[row], match, surroundings(joined[row], likely)):
                    if (chance := probability(chances, n)) >= least:
                        rows.setdefault((row, n.line, n.licence), (ids[row], n.line, n.licence, chance, n.match))
            values = zip(*rows.values(), strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], columns)

    return texts.mapInArrow(found, "doc_id long, paragraph int, licence string, probability double, match double")
