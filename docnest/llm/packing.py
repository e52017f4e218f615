"""Packing tokenised documents into training sequences of one length.

Each task packs the documents of its own input partition, so nothing is shuffled. Documents
longer than a sequence first give up whole sequences; what remains of each is packed by
minimum bin slack: for one sequence after the other, a subset-sum search over the lengths
still left finds the lengths that fill it closest to capacity. Reachable sums are the bits
of one integer, and the counts used of each length are read back from the stages of the
search. At the end of a partition the last, partly filled sequence is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.llm.text import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
# Ids held before a task packs them; unfilled sequences move on to the next lot.
LOT_TOKENS = 1 << 22
# Distinct pieces of text whose ids a task remembers; most rare ones never return.
KNOWN_PIECES = 500_000
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and digits, or signs with the letters after them: an apostrophe may belong to these.
PIECE = re.compile(rf"[^\W_]+|(?:[^\w{SPACES}]|_)+[^\W_]*")
# This letter becomes two when lower-cased, which changes the order of marks that follow it.
MARKED_I = re.compile(r"İ[^\w\x00-\x7f]")
PIECES = "id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class PieceIds(dict):
    """Token ids, as bytes, of the pieces a text is cut into, encoded when first met."""

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = tokenizer
        # Words are cut and normalised already, so only their bytes remain to be mapped.
        self.word_tokenizer = Tokenizer(tokenizer.model)
        self.word_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(f"({'|'.join(added)})") if added else None

    def cut(self, text: str) -> list[str]:
        """The pieces of a text that the tokenizer encodes independently of each other.

        The tokenizer takes its added tokens out first. It then composes characters,
        lower-cases them one by one, and never joins a letter or digit with a space or sign
        after it. Doing so here makes most pieces alike.
        """
        if self.added and self.added.search(text):
            parts = self.added.split(text)
            return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else self._cut_plain(part))]
        return self._cut_plain(text)

    @staticmethod
    def _cut_plain(text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() looks at its neighbours
            if MARKED_I.search(text):
                return [text]
        return PIECE.findall(text.lower())

    @staticmethod
    def _encode(tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> None:
        """Encode pieces made of letters only together, and part them where the ids end a word."""
        for at in range(0, len(words), 512):
            part = words[at:at + 512]
            ids = self._encode(self.word_tokenizer, [" ".join(part)])[0]
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(part):
                raw = ids.tobytes()
                self.update((word, raw[4 * a:4 * b]) for word, a, b in zip(part, [0, *ends], ends))
            else:
                self.update((word, own.tobytes()) for word, own in zip(part, self._encode(self.tokenizer, part)))

    def learn(self, texts: list[list[str]]) -> None:
        if len(self) > KNOWN_PIECES:
            self.clear()
        new = set(filterfalse(self.__contains__, chain.from_iterable(texts)))
        self._encode_words([piece for piece in new if piece.isalpha()])
        others = [piece for piece in new if not piece.isalpha()]
        self.update((piece, ids.tobytes()) for piece, ids in zip(others, self._encode(self.tokenizer, others)))


def encode_documents(pieces: PieceIds, texts: list[str | None], end_id: int) -> list[np.ndarray]:
    """Token ids of each text, closed by ``end_id``."""
    cut = [pieces.cut(text or "") for text in texts]
    pieces.learn(cut)
    end = np.array([end_id], "<u4").tobytes()
    return [np.frombuffer(b"".join([*map(pieces.__getitem__, c), end]), "<u4") for c in cut]


def fill(lengths: list[int], left: Counter, capacity: int) -> list[int]:
    """The lengths, out of those ``left``, that fill one sequence closest to ``capacity``.

    ``lengths`` lists the distinct lengths, longest first. The longest always takes part, so
    it cannot be left over; the search ends early once the capacity itself can be reached.
    """
    first = lengths[0]
    room = capacity - first
    inside, reach, stages = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        count = left[length] - (length == first)
        if length > room or count == 0:
            continue
        before, copies = reach, 1
        while count > 0 and copies * length <= room:  # 1, 2, 4, ... copies cover every count
            take = min(copies, count)
            reach |= (reach << (take * length)) & inside
            count -= take
            copies *= 2
        stages.append((length, before))
        if reach >> room & 1:
            break
    best, chosen = reach.bit_length() - 1, [first]
    for length, before in reversed(stages):
        while not before >> best & 1:
            chosen.append(length)
            best -= length
    return chosen


def pack_lengths(pieces: dict[int, list], capacity: int) -> Iterator[tuple[int, list]]:
    """Pack pieces, given by length, into sequences: (slack, pieces) for each."""
    lengths = sorted(pieces, reverse=True)
    left = Counter({length: len(found) for length, found in pieces.items()})
    while lengths:
        chosen = Counter(fill(lengths, left, capacity))
        slack = capacity - sum(length * n for length, n in chosen.items())
        for _ in range(min(left[length] // n for length, n in chosen.items())):
            yield slack, [pieces[length].pop() for length, n in chosen.items() for _ in range(n)]
            left.subtract(chosen)
        lengths = [length for length in lengths if left[length]]


class _Packer:
    """Packs the documents of one task. A piece is (id, ids of the document, start, length)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list] = defaultdict(list)
        self.open_tokens = 0
        self.rows: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._write([(key, ids, start, self.capacity)])
        if whole < len(ids):
            self.open[len(ids) - whole].append((key, ids, whole, len(ids) - whole))
            self.open_tokens += len(ids) - whole

    def pack(self, last: bool) -> None:
        """Write full sequences; others stay open, or are cut to powers of two if ``last``."""
        rest: dict[int, list] = defaultdict(list)
        for slack, pieces in pack_lengths(self.open, self.capacity):
            if slack == 0:
                self._write(pieces)
            else:
                for piece in pieces:
                    rest[piece[3]].append(piece)
        self.open, self.open_tokens = rest, sum(length * len(p) for length, p in rest.items())
        if last:
            self._cut([piece for found in rest.values() for piece in found])
            self.open, self.open_tokens = defaultdict(list), 0

    def _cut(self, pieces: list) -> None:
        total = sum(piece[3] for piece in pieces)
        while total:
            size = min(self.capacity, 1 << (total.bit_length() - 1))
            total, sequence = total - size, []
            while size:
                key, ids, start, length = pieces.pop()
                taken = min(length, size)
                sequence.append((key, ids, start, taken))
                if taken < length:
                    pieces.append((key, ids, start + taken, length - taken))
                size -= taken
            self._write(sequence)

    def _write(self, pieces: list) -> None:
        offset = 0
        for key, ids, start, length in pieces:
            self.rows.append((key, start, length, len(ids), self.sequence, offset, ids[start:start + length].tobytes()))
            offset += length
        self.sequence += 1

    def take(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.rows), 1024):
            columns = zip(*self.rows[at:at + 1024])
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        self.rows = []


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of token sequences: every token of every document lies in exactly one piece.

    Returns ``id_col``, start (tokens of the document before the piece), length, doc_tokens,
    sequence_id, offset (place in the sequence) and ids (little-endian 32-bit token ids).
    Every document ends with ``end_id``; a NULL or empty text is that id alone. Sequences hold
    ``capacity`` tokens, or a smaller power of two at the end of a partition. Rows repeating
    an id are packed each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        known = PieceIds(Tokenizer.from_str(definition))
        packer = _Packer(capacity, TaskContext.get().partitionId() << 32)
        schema = None
        for batch in batches:
            schema = schema or pa.schema([("id", batch.schema.field(0).type)] + [
                (name, pa.int64()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
                + [("ids", pa.binary())])
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for key, ids in zip(part.column(0).to_pylist(), encode_documents(known, part.column(1).to_pylist(), end_id)):
                    packer.add(key, ids)
                if packer.open_tokens > LOT_TOKENS:
                    packer.pack(last=False)
                yield from packer.take(schema)
        packer.pack(last=True)
        if packer.rows:
            yield from packer.take(schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES.format(id_type=id_type)).withColumnRenamed("id", id_col)


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences, each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
