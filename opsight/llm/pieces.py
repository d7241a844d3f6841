"""SentencePiece encoding and decoding by a streaming search over piece boundaries.

For a BPE piece model, a sequence of pieces is the encoding of its text exactly if each pair of
neighbours is the encoding of the two pieces' text. So every boundary has one best last piece,
found by looking back over the longest piece at most. Once the best paths of all boundaries in
that window pass one boundary, the ids before it can't change and are committed; memory doesn't
grow with the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from opsight.llm.tables import corpus_table

SPACE = "▁"
LETTER, OTHER = r"[^\W\d_¹²³]", rf"(?!{SPACE})[\W\d_¹²³]"
CACHED_WORDS, CACHED_CHARS, CACHED_PAIRS, COMMIT_EVERY = 50_000, 48, 300_000, 64
Path = tuple[int, int]  # where the last piece before a boundary starts, and its id


class KnownWords(dict):
    """Word -> ids as 32-bit numbers, found when a word is first asked for.

    Words in use outlast a full table: they are taken over from the one before.
    """

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec, self.before = codec, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = array("i", self.codec.word_ids(word)).tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.before = dict(self)
                self.clear()
            self[word] = ids
        return ids


Edges = list[tuple[str, float]]  # parts at one end of a piece as it is merged, each with the score of the merge that ends it


def edges_of(piece: str, scores: dict[str, float]) -> tuple[Edges, Edges] | None:
    """First and last parts of a piece while its characters are merged; None if they don't merge into it."""
    parts, first, last = list(piece), [], []
    while len(parts) > 1:
        score, place = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if score == -np.inf:
            return None
        if place == 0:
            first.append((parts[0], score))
        if 2 - place == len(parts):
            last.append((parts[-1], score))
        parts[-place:2 - place] = [parts[-place] + parts[1 - place]]
    return [*first, (piece, -np.inf)], [*last, (piece, -np.inf)]


class Neighbours(dict):
    """Whether two pieces may stand side by side in an encoding, by left id * number of ids + right id.

    They may unless parts at their border would merge before either part is merged otherwise;
    of equal merges the leftmost comes first.
    """

    def __init__(self, scores: dict[str, float], edges: dict[int, tuple[Edges, Edges]], n_ids: int):
        super().__init__()
        self.scores, self.edges, self.n_ids = scores, edges, n_ids

    def __missing__(self, pair: int) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        left, right = divmod(pair, self.n_ids)
        self[pair] = fits = self.apart(self.edges[left][1], self.edges[right][0])
        return fits

    def apart(self, lefts: Edges, rights: Edges) -> bool:
        for left, left_ends in lefts:
            for right, right_ends in rights:
                score = self.scores.get(left + right)
                if score is not None and score > left_ends and score >= right_ends:
                    return False
        return True


class PieceCodec:
    """Encodes and decodes with a BPE piece model with byte fallback and no text normalization."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        names = [processor.id_to_piece(i) for i in ids]
        special = [processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) for i in ids]
        if processor.normalize(" ﬁ  x") != f"{SPACE * 2}ﬁ{SPACE * 2}x":
            raise ValueError("expected a model that keeps the text as it is and puts a space before it")
        ids_of = {p: i for i, p in enumerate(names) if not special[i]}
        scores = {p: processor.get_score(i) for p, i in ids_of.items()}
        edges = {i: found for p, i in ids_of.items() if (found := edges_of(p, scores))}
        self.pieces = ahocorasick.Automaton()
        for i in edges:
            self.pieces.add_word(names[i], (len(names[i]), i))
        self.pieces.make_automaton()
        self.longest = max(map(len, ids_of))
        self.fits = Neighbours(scores, edges, len(names))
        self.bytes = {int(names[i][3:5], 16): i for i in ids if processor.is_byte(i)}
        values = {i: b for b, i in self.bytes.items()}
        self.data = [bytes([values[i]]) if i in values else b"" if special[i] else
                     names[i].replace(SPACE, " ").encode() for i in ids]
        # no piece joins what these patterns part, so each part has its own encoding
        spaced = any(SPACE in p.lstrip(SPACE) for p in ids_of)
        mixed = re.compile(f"{LETTER}{OTHER}|{OTHER}{LETTER}")
        self.words = re.compile("(?s).+" if spaced else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if any(map(mixed.search, ids_of))
                                else f"{SPACE}*{LETTER}+|{SPACE}*(?:{OTHER})+|{SPACE}+")
        # a character without a piece joins nothing; it becomes its bytes
        self.alphabet = frozenset("".join(ids_of))
        if not self.alphabet <= ids_of.keys():
            raise ValueError("expected a model with a piece for each character of its pieces")
        self.known = KnownWords(self)

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text of known characters, committed as soon as all paths in the window agree on them."""
        paths: dict[int, Path] = {}
        fits, n, done, last = self.fits, len(self.data), 0, 0
        for at, (length, piece) in self.pieces.iter(text):  # all pieces that end here, longest first
            end = at + 1
            start = end - length
            if end == last or start < done or start and not fits[paths[start][1] * n + piece]:
                continue
            paths[end] = (start, piece)
            last = end
            if end % COMMIT_EVERY == 0:
                meeting = set(range(max(done, end - self.longest + 1), end + 1))
                while len(meeting) > 1:
                    furthest = max(meeting)
                    meeting.remove(furthest)
                    meeting.add(max(paths[furthest][0], done))
                shared = meeting.pop()
                if shared > done:
                    yield from self._back(paths, shared, done)
                    paths = {b: p for b, p in paths.items() if b >= shared}
                    done = shared
        yield from self._back(paths, len(text), done)

    def short_ids(self, text: str) -> list[int]:
        """Ids of a text of known characters that is too short to commit any before its end."""
        fits, n, last = self.fits, len(self.data), -1
        pieces, lengths = [0] * len(text), [0] * len(text)  # of the best last piece, by where it ends
        for at, (length, piece) in self.pieces.iter(text):
            if at != last and (at < length or fits[pieces[at - length] * n + piece]):
                pieces[at], lengths[at] = piece, length
                last = at
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(pieces[at])
            at -= lengths[at]
        return ids[::-1]

    @staticmethod
    def _back(paths: dict[int, Path], end: int, start: int) -> list[int]:
        pieces = []
        while end > start:
            end, piece = paths[end]
            pieces.append(piece)
        return pieces[::-1]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word with its spaces; characters without a piece become their bytes."""
        if self.alphabet.issuperset(word):
            return self.short_ids(word) if len(word) < COMMIT_EVERY else list(self.stream(word))
        out: list[int] = []
        for known, part in groupby(word, self.alphabet.__contains__):
            part = "".join(part)
            out.extend(self.stream(part) if known else map(self.bytes.__getitem__, part.encode()))
        return out

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.data.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_of_worker: dict[int, PieceCodec] = {}


def worker_codec(key: int, model: Broadcast) -> PieceCodec:
    """The codec of this Python worker, kept over its tasks."""
    if key not in _of_worker:
        _of_worker.clear()
        _of_worker[key] = PieceCodec(model.value)
    return _of_worker[key]


def ids_of_batch(codec: PieceCodec, texts: pa.Array) -> tuple[pa.ListArray, pa.BooleanArray]:
    """Ids of each text, and whether they decode to it; one text at a time is a Python string."""
    ids, ends, same = array("i"), array("i", [0]), []
    for value in texts:
        text = value.as_py()
        own = codec.encode(text)
        same.append(codec.decode(own) == text)
        ids.frombytes(own.tobytes())
        ends.append(len(ids))
    return pa.ListArray.from_arrays(*(pa.array(np.frombuffer(x, np.int32)) for x in (ends, ids))), pa.array(same, pa.bool_())


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the piece ids of each whole text; a null text gives null ids, an empty one none.

    ``model`` is the content of a model file. Begin and end ids are not added.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), hash(model)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(key, shared)
        for texts in batches:
            yield ids_of_batch(codec, texts)[0]

    text = F.col(text_col)
    return docs.withColumn(ids_col, F.when(text.isNotNull(), encoded(F.coalesce(text, F.lit("")))))


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's piece ids; null ids give a null text.

    Every text comes back as it was, but for U+2581, the model's own mark for a space.
    """
    shared, key = encoded.sparkSession.sparkContext.broadcast(model), hash(model)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = worker_codec(key, shared)
        for rows in batches:
            yield pd.Series([None if ids is None else codec.decode(ids) for ids in rows], dtype=object)

    return encoded.withColumn(text_col, decoded(ids_col))


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a model file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, piece_ids, n_pieces and round_trip: whether the decoded ids are the text.

    Both directions run in one pass, so only ids leave the Python worker. All but doc_id are
    null for a null text.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), hash(model)

    @F.arrow_udf("struct<ids:array<int>,same:boolean>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(key, shared)
        for texts in batches:
            yield pa.StructArray.from_arrays(ids_of_batch(codec, texts), ["ids", "same"])

    known = F.col("text").isNotNull()
    return (docs.select("doc_id", known.alias("_known"), coded(F.coalesce("text", F.lit(""))).alias("_coded"))
            .select("doc_id", F.when(F.col("_known"), F.col("_coded.ids")).alias("piece_ids"),
                    F.when(F.col("_known"), F.size("_coded.ids")).alias("n_pieces"),
                    F.when(F.col("_known"), F.col("_coded.same")).alias("round_trip")))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    return encoded_texts(corpus_table(spark, tables_dir, "documents"), read_model())
