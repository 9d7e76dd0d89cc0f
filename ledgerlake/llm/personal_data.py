"""Personal data in texts: known forms by pattern, and others by the contexts that known ones share."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.spans import overlap_test
from ledgerlake.llm.tables import stored, with_row_key
from ledgerlake.llm.textarrays import slices

#: The pattern matches, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
LEARNT = "context"
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What an unseen identifier looks like: a word that ends in a digit, and groups of digits with single
#: separators. It needs MIN_DIGITS digits. Possessive groups keep the search linear in long digit runs.
CANDIDATE = re.compile(r"(?<![0-9A-Za-z])(?:(?<![0-9][-._/])|(?=[A-Za-z]))"
                       r"[0-9A-Za-z]++(?<=[0-9])(?:[-._/][0-9]++)*+(?![0-9A-Za-z])")
MIN_DIGITS = 6
CONTEXT_CHARS = 60
SPAN = "struct<kind string, start int, end int>"
#: Words on both sides of an identifier, on its left alone, and on its right alone.
SIDES = 3
#: A context with more than this share of all pairs is joined by broadcast; so few can exist.
HOT_SHARE = 1 / 2000


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, @ and a domain, found from each @ outwards so that long texts stay cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def pattern_matches(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of every match, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _occurrences(text: str) -> list[tuple[int, int, int, str, list[str | None]]]:
    """(start, place in KINDS or past it, end, entity, contexts) of matches and of other identifiers.

    The contexts, in lower case, are the two words before with the word after, the two words before, and the
    two words after. The last two are None where the text has fewer words there.
    """
    base = pattern_matches(text)
    known = overlap_test([(a, b) for a, _, b in base])
    found = base + [(m.start(), len(KINDS), m.end()) for m in CANDIDATE.finditer(text)
                    if sum(map(str.isdigit, m[0])) >= MIN_DIGITS and not known(*m.span())]
    result = []
    for start, kind, end in sorted(found):
        before = text[max(0, start - CONTEXT_CHARS):start].lower().split()[-2:]
        after = text[end:end + CONTEXT_CHARS].lower().split()[:2]
        result.append((start, kind, end, text[start:end], [" ".join((*before, "_", *after[:1])), " ".join(before) if len(before) == 2 else None,
                                                           " ".join(after) if len(after) == 2 else None]))
    return result


def _with_trust(graph: DataFrame, contexts: DataFrame, pairs: int) -> DataFrame:
    """graph with the trust of each context; `contexts` holds each one once, with its n pairs."""
    keys, is_hot = ["side", "context"], F.col("n") > pairs * HOT_SHARE
    hot = F.broadcast(contexts.where(is_hot))
    return graph.join(hot, keys).unionByName(graph.join(hot.select(*keys), keys, "left_anti").join(contexts.where(~is_hot), keys))


def _believed(graph: DataFrame, rounds: int, min_confidence: float) -> DataFrame:
    """Entities outside the patterns that contexts of known personal data vouch for.

    graph(entity, side, context, known) has one row per pair. A context is as reliable as the entities
    it surrounds, with one unknown entity added so that rare contexts prove little. An entity is
    as credible as the chance that not all of its contexts are wrong. The contexts of one side are taken
    together and the best side counts, as those of different sides share their words. Both are scored in turn.
    """
    pairs, known = graph.count(), graph.where("known").select("entity").distinct()
    belief = graph.groupBy("entity").agg(F.max("known").cast("double").alias("belief"))
    for _ in range(rounds):
        contexts = stored(graph.join(belief, "entity").groupBy("side", "context")
                          .agg((F.sum("belief") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("n")), "contexts")
        doubt = F.log1p(-F.col("trust"))
        sides = [F.coalesce(F.sum(F.when(F.col("side") == side, doubt)), F.lit(0.0)) for side in range(SIDES)]
        # Known entities stay certain, so only other pairs meet their contexts again.
        unseen = stored(_with_trust(graph.where("not known"), contexts, pairs).groupBy("entity")
                        .agg((1 - F.exp(F.least(*sides))).alias("belief")).join(known, "entity", "left_anti"), "beliefs")
        belief = unseen.union(known.select("entity", F.lit(1.0)))
    return unseen.where(F.col("belief") >= min_confidence).select("entity")


def find_personal_data(docs: DataFrame, rounds: int = 2, min_confidence: float = 0.8, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: id_col and spans, an array of (kind, start, end) in code points.

    Kinds `email`, `ip`, `card` and `phone` are pattern matches: addresses with a dotted domain,
    four numbers up to 255, 14 to 19 digits that pass the Luhn test, and + with 10 to 15 digits.
    They are the seeds from which contexts are learnt. A `context` span is another identifier of
    six or more digits that such contexts surround, at min_confidence or more; the words on one side are
    enough. Spans are ordered
    by start, then kind. Null texts have none. Rows that repeat an id, or have none, are documents
    of their own; other columns are ignored; an empty table gives no rows.
    """
    docs, key = with_row_key(docs, id_col)
    kind = dict(docs.dtypes)[id_col]
    names = (*KINDS, LEARNT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                          ("entity", pa.string()), ("contexts", pa.list_(pa.string()))])
        for part in (s for b in batches for s in slices(b, 2)):
            found = [[{"kind": names[k], "start": a, "end": b, "entity": e, "contexts": c} for a, k, b, e, c in _occurrences(t)]
                     for t in pc.fill_null(part.column(2), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.list_(item))],
                                             ["key", "id", "found"])

    scanned = stored(docs.select(F.col(key).cast("long").alias("key"), F.col(id_col).alias("id"), F.col(text_col).cast("string"))
                     .mapInArrow(run, f"key long, id {kind}, found array<struct<kind string, start int, end int, "
                                      "entity string, contexts array<string>>>"), "identifiers")
    single = scanned.select("key", F.explode("found").alias("one")).select("key", "one.*")
    graph = stored(single.select("entity", (F.col("kind") != LEARNT).alias("known"), F.posexplode("contexts").alias("side", "context"))
                   .where("context is not null").groupBy("entity", "side", "context").agg(F.max("known").alias("known")), "context-graph")
    believed = single.where(F.col("kind") == LEARNT).join(_believed(graph, rounds, min_confidence), "entity", "left_semi")
    added = believed.groupBy("key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    base = F.transform(F.filter("found", lambda s: s["kind"] != LEARNT),
                       lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    order = F.array(*map(F.lit, names))
    ranked = F.transform(F.concat(base, F.coalesce("added", F.array().cast(f"array<{SPAN}>"))),
                         lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"),
                                            s["end"].alias("end"), s["kind"].alias("kind")))
    return scanned.join(added, "key", "left").select(
        F.col("id").alias(id_col),
        F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                             s["end"].alias("end"))).alias("spans"))
