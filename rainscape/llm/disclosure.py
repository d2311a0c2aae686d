"""Personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers:
the protected entities. A term can reveal an entity without naming it. How much
it does is estimated from the whole corpus: with e an entity and t a term, the
pointwise mutual information PMI(e; t) = log p(e | t) - log p(e), divided by the
entity's information content -log p(e), is the share of the entity that the term
discloses. It is 1 if the term stands nowhere but near that entity. Terms above
one limit are removed from the entity's surroundings, those above a lower one
are generalised.

All probabilities are shares of the corpus's words outside entities: p(e) of those
near e, p(e | t) of the occurrences of t near e. Copied passages and fixed
signatures count as often as they stand there, on both sides of each share.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.llm.frames import id_and_text, pieces, texts_of, written
from rainscape.llm.words import ALPHANUMERIC, FOLD_ASCII, hash_words, text_groups

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: Kinds of spans in the order in which they are listed; the last two are terms that disclose.
KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
SPANS = "array<struct<kind:int,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")]))
_NEAR = ("entity", "term", "start", "end")
_NEAR_TYPE = pa.list_(pa.struct([(n, pa.int64()) for n in _NEAR]))


def is_ip(text: str) -> bool:
    """Four numbers of at most 255."""
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    """16 to 19 digits whose Luhn sum ends in 0."""
    digits = [int(c) for c in text if c.isdigit()]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    """8 to 15 digits."""
    return 8 <= sum(c.isdigit() for c in text) <= 15


def entities(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all personal data, in code points, by kind and start."""
    rules = []
    if "@" in text:
        rules.append((0, EMAIL, None))
    if _DIGIT.search(text):
        rules += [(1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)]
    return [
        (kind, m.start(), m.end()) for kind, rule, holds in rules for m in rule.finditer(text) if not holds or holds(m[0])
    ]


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _surroundings(text: str, found: list[tuple[int, int, int]], reach: int) -> tuple[list[dict], list[int]]:
    """The words up to ``reach`` words before and after each entity, and the words in entities, which aren't among them.

    A word near several mentions of one entity is listed once.
    """
    data = text.encode()
    starts, ends, hashes = hash_words(data.translate(FOLD_ASCII), ALPHANUMERIC)
    if len(data) != len(text):  # from bytes to code points
        points = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
        starts, ends = points[starts], points[ends]
    free = np.ones(len(hashes), bool)
    for _, start, end in found:
        free[np.searchsorted(ends, start, side="right") : np.searchsorted(starts, end)] = False
    inside = hashes[~free].view(np.int64).tolist()
    starts, ends, hashes = starts[free], ends[free], hashes[free]
    near = {}
    for _, start, end in found:
        middle = int(np.searchsorted(starts, start))
        low, high = max(0, middle - reach), min(len(hashes), middle + reach)
        entity = _number(text[start:end].lower())
        columns = hashes[low:high].view(np.int64), starts[low:high], ends[low:high]
        for term, *place in zip(*(c.tolist() for c in columns)):
            near[entity, place[0]] = dict(zip(_NEAR, (entity, term, *place)))
    return list(near.values()), inside


def _finder(reach: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            spans, near, inside = [], [], []
            for text in batch.column("text").to_pylist():
                found = entities(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                for column, words in zip((near, inside), _surroundings(text, found, reach) if found else ([], [])):
                    column.append(words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(spans, _SPAN_TYPE), pa.array(near, _NEAR_TYPE),
                    pa.array(inside, pa.list_(pa.int64())),
                ],
                ["doc_id", "spans", "near", "inside"],
            )

    return find


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, added up within a task before they are shuffled."""
    def rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        terms, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return terms, np.bincount(at, np.concatenate([p[1] for p in parts]), len(terms)).astype(np.int64)

    def batch_of(part: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1])], ["term", "n"])

    parts: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in pieces(batches):
        texts = texts_of(batch)
        for first, end in text_groups(texts):
            _, _, hashes = hash_words(b"\n".join(texts[first:end]).translate(FOLD_ASCII), ALPHANUMERIC)
            parts.append(np.unique(hashes, return_counts=True))
            size += len(parts[-1][0])
        if size > 2_000_000:
            total = rows(parts)
            parts, size = ([total], len(total[0])) if len(total[0]) < 1_000_000 else ([], 0)
            if not parts:
                yield batch_of(total)
    if parts:
        yield batch_of(rows(parts))


def disclosures(
    docs: DataFrame, reach: int = 10, occurrences: int = 3, removed: float = 0.95, generalised: float = 0.8
) -> DataFrame:
    """Personal data and disclosing terms in each row's whole text: ``doc_id, spans``.

    ``spans`` holds the ``kind`` (its place in ``KINDS``), ``start`` and ``end`` in
    code points, sorted. To be judged, a term must stand within ``reach`` words of an
    entity at least so many times (``occurrences``), in copies of a passage too. Null
    texts are empty. Rows with the same id share the terms found in either; rows
    without an id get personal data only.
    """
    texts = id_and_text(docs)
    found = written(
        texts.mapInArrow(
            _finder(reach),
            f"doc_id long, spans {SPANS}, near array<struct<{','.join(f'{n}:long' for n in _NEAR)}>>, inside array<long>",
        ),
        "personal-data",
    )
    near = found.where(F.size("near") > 0).select("doc_id", F.inline("near"))
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("together"))
    own = near.groupBy("entity").agg(F.count("*").alias("n_entity"))
    inside = found.select(F.explode("inside").alias("term"), F.lit(-1).cast("long").alias("n"))
    terms = written(
        texts.select("text").mapInArrow(_term_counts, "term long, n long").union(inside).groupBy("term").agg(F.sum("n").alias("n_term")),
        "term-counts",
    )
    total = terms.agg(F.sum("n_term")).first()[0] or 1
    information = -F.log(F.col("n_entity") / F.lit(float(max(total, 2))))
    share = 1 + F.log(F.least(F.col("together") / F.col("n_term"), F.lit(1.0))) / information
    revealing = (
        pairs.where(F.col("together") >= occurrences)
        .join(own, "entity")
        .join(terms, "term")
        .where(F.col("n_entity") < total)
        .select("entity", "term", share.alias("share"))
        .where(F.col("share") >= generalised)
        .select("entity", "term", F.when(F.col("share") >= removed, KINDS.index("removed")).otherwise(KINDS.index("generalised")).alias("kind"))
    )
    added = (
        near.join(revealing, ["entity", "term"])
        .groupBy(F.col("doc_id").alias("id"), F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
        .agg(F.min("kind").alias("kind"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("terms"))
    )
    both = F.concat("spans", F.coalesce("terms", F.expr(f"cast(array() as {SPANS})")))
    return found.select("doc_id", "spans").join(added, found.doc_id == added.id, "left").select(
        "doc_id", F.sort_array(both).alias("spans")
    )


def sanitise(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with its entities named by their kind, removed terms left out, and generalised ones as ``<term>``."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end <= at:
            continue
        name = KINDS[kind]
        out += [text[at : max(at, start)], "" if name == "removed" else "<term>" if name == "generalised" else f"<{name}>"]
        at = end
    return "".join([*out, text[at:]])
