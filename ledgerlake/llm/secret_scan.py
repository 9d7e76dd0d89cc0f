"""Credentials in texts: known forms by pattern, and others by a learnt grammar of credentials."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import nsmallest
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.automata import ProbabilisticAutomaton
from ledgerlake.llm.spans import overlap_test
from ledgerlake.llm.tables import stored
from ledgerlake.llm.textarrays import slices

#: The pattern matches, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
LEARNT = "learnt"
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings that may be credentials: those that an assignment could hold.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Strings up to this length are scored once per task and format.
SHORT = 64
SPANS = "array<struct<kind string, start int, end int>>"

#: Letters and digits count by class, so that a format is learnt and not its examples.
CLASSES = {c: name for name, chars in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz",
                                       "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars}


def _shape(value: str) -> str:
    return "".join(CLASSES.get(c, c) for c in value)


def pattern_matches(text: str) -> list[tuple[int, int, int, str]]:
    """(start, place in KINDS, end, credential) of every match, in order."""
    lower = text.lower()
    found = []
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


class CredentialGrammar:
    """Automata of each kind of credential and of ordinary strings, which tell the two apart.

    A string is a credential if one kind makes it at least as likely as that kind's own examples, the
    unlikeliest twentieth aside, and likelier than ordinary strings do.
    """

    def __init__(self, examples: dict[str, list[str]], ordinary: Iterable[str] = ()):
        self.automata = []
        for values in examples.values():
            shapes = [_shape(v) for v in values]
            automaton = ProbabilisticAutomaton(shapes)
            scores = sorted(map(automaton.log_likelihood, shapes))
            self.automata.append((automaton, scores[len(scores) // 20]))
        self.ordinary = ProbabilisticAutomaton(map(_shape, ordinary))
        self.known: dict[str, bool] = {}

    def _accepts(self, shape: str) -> bool:
        scores = [score for automaton, least in self.automata if (score := automaton.log_likelihood(shape)) >= least]
        return bool(scores) and max(scores) > self.ordinary.log_likelihood(shape)

    def accepts(self, value: str) -> bool:
        shape = _shape(value)
        if len(shape) > SHORT:
            return self._accepts(shape)
        if shape not in self.known:
            if len(self.known) > 1 << 17:
                self.known.clear()
            self.known[shape] = self._accepts(shape)
        return self.known[shape]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All pattern matches, and candidates outside them that the grammar accepts."""
        base = pattern_matches(text)
        spans = [(start, kind, end) for start, kind, end, _ in base]
        known = overlap_test([(start, end) for start, _, end, _ in base])
        for m in CANDIDATE.finditer(text):
            if not known(*m.span()) and self.accepts(m[0]):
                spans.append((m.start(), len(KINDS), m.end()))
        return [((*KINDS, LEARNT)[kind], start, end) for start, kind, end in sorted(spans)]


def learn_grammar(docs: DataFrame, max_examples: int = 300, max_length: int = 200, text_col: str = "text") -> CredentialGrammar:
    """Infer the grammar from credentials that the patterns find in all texts.

    At most max_examples different credentials of each kind are used, and as many of the other strings
    that might be one, chosen by a checksum, none longer than max_length. The grammar then scores
    candidates of any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[set[tuple[int, str]]] = [set() for _ in (*KINDS, LEARNT)]
        for part in (s for b in batches for s in slices(b, 0)):
            for text in pc.fill_null(part.column(0), "").to_pylist():
                matches = pattern_matches(text)
                for _, kind, _, value in matches:
                    if len(value) <= max_length:
                        found[kind].add((crc32(value.encode()), value))
                known = overlap_test([(start, end) for start, _, end, _ in matches])
                found[-1] |= {(crc32(m[0].encode()), m[0]) for m in CANDIDATE.finditer(text)
                              if len(m[0]) <= max_length and not known(*m.span())}
            found = [set(nsmallest(max_examples, values)) for values in found]
        rows = [(kind, *v) for kind, values in enumerate(found) for v in sorted(values)]
        kinds, draws, values = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(draws, pa.int64()), pa.array(values, pa.string())],
                                         ["kind", "draw", "value"])

    values = stored(docs.select(F.col(text_col).cast("string")).mapInArrow(run, "kind int, draw long, value string").distinct(),
                    "credential-examples")
    *examples, ordinary = ([r.value for r in values.where(F.col("kind") == k).orderBy("draw", "value").limit(max_examples).collect()]
                           for k in range(len(KINDS) + 1))
    return CredentialGrammar({kind: found for kind, found in zip(KINDS, examples) if found}, ordinary)


def find_secrets(docs: DataFrame, grammar: CredentialGrammar | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id_col and spans, an array of (kind, start, end) in code points.

    Kinds `assign`, `access` and `hex` are pattern matches: a keyword with an assigned value of 12
    or more characters, an access key id, and 16 or more lower-case hexadecimal digits. `learnt`
    spans are other strings of 12 or more characters that could stand in an assignment and that the
    grammar accepts. Spans are ordered by start, then kind. Null texts have none; repeated rows and
    null ids come back as they are; other columns are ignored. An empty table gives no rows. Without a
    grammar, one is learnt from docs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar or learn_grammar(docs, text_col=text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for part in (s for b in batches for s in slices(b, 1)):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in shared.value.spans(t)]
                     for t in pc.fill_null(part.column(1), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind)], [id_col, "spans"])

    return (docs.select(id_col, F.col(text_col).cast("string"))
            .mapInArrow(run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, spans {SPANS}"))
