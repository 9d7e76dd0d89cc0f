"""SentencePiece encoding and decoding with a table of distinct marked words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.textarrays import slices

MARK = "▁"
#: A run of white-space markers and the characters up to the next one.
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
TABLE_ROWS = 1 << 19


class WordTable:
    """Piece ids and decoded text of every distinct marked word met so far.

    Byte-pair merges never cross a marker if no piece has one after another character. Each
    marked word can then be segmented alone, and a text's ids are those of its words in order.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.vocab_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces) or self.library.normalize(" a  B\n") != f"{MARK}{MARK}a {MARK}B\n":
            raise ValueError("this model has pieces across white space, or changes texts before it splits them")
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.decoded: list[str] = []
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        # The library puts one marker before each text, so the word goes in without its first.
        encoded = self.library.encode([w[1:].replace(MARK, " ") for w in words], num_threads=1)
        encoded = [e or [self.library.piece_to_id(MARK)] for e in encoded]
        self.decoded += [" " + text for text in self.library.decode(encoded, num_threads=1)]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.ids = np.concatenate((self.ids, np.fromiter((i for e in encoded for i in e), np.int32, int(sizes.sum()))))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))

    def convert(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of each text, and what they decode to."""
        if len(self.place) > TABLE_ROWS:
            self.clear()
        words = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = {w for of in words for w in of} - self.place.keys()
        if new:
            self._learn(list(new))
        places = [[self.place[w] for w in of] for of in words]
        decoded = ["".join([self.decoded[p] for p in of])[1:] for of in places]
        flat = np.fromiter((p for of in places for p in of), np.int64, sum(map(len, places)))
        size = self.ends[flat + 1] - self.ends[flat]
        total = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.ends[flat] - total[:-1], size)]
        bounds = total[np.cumsum([0, *map(len, places)])]
        return (pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), pa.array(decoded, pa.string()))


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, piece_ids and decoded_text.

    piece_ids are what the sentencepiece library gives for the whole text, without begin and end
    ids; decoded_text is what it decodes them to. A null or empty text has no ids and decodes to an
    empty text. Repeated rows and null ids come back as they are; other columns of docs are
    ignored; an empty table gives no rows. model_path names a byte-pair model on the machine that
    starts the job. Each task keeps a table of at most about TABLE_ROWS distinct words.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)
        for part in (s for b in batches for s in slices(b, 1)):
            yield pa.RecordBatch.from_arrays([part.column(0), *table.convert(pc.fill_null(part.column(1), "").to_pylist())],
                                             [id_col, "piece_ids", "decoded_text"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, piece_ids array<int>, decoded_text string")
