"""An interpolated modified Kneser-Ney bigram model, trained and applied with Spark.

Counting: each task counts the word pairs of its texts and sends them, sorted, to shards of
the pair hashes. A shard adds up its pairs, writes them as a sorted hash array to the shared
folder, and passes on what single words need: how often they occur, how many different
words precede them and how many pairs starting with them were seen once, twice or more
often. Those figures, added up per word, become sorted arrays too.

Scoring: workers memory-map the arrays and look all pairs of many texts up at once. Only
pages that are looked at are read, and all workers of a machine share them.

Words are held as 64-bit hashes. Arrays are little-endian and written through the file
system that the shared folder's address names; where that is not a mounted folder, a worker
fetches an array once into an unnamed temporary file and maps that.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.llm.grams import lots, mix, word_hashes
from docnest.llm.text import read_table
from docnest.operators.materialize import materialize
from docnest.session import scratch_path

START, END, TOTALS = np.uint64(1), np.uint64(2), np.uint64(3)  # hashes set aside
# Pairs a task holds before it merges equal ones, and texts whose pairs make up one shard.
HELD_PAIRS = 1 << 22
TEXTS_PER_SHARD = 4096
PAIR = np.dtype([("key", "<u8"), ("n", "<f4")])
WORD = np.dtype([("key", "<u8"), ("count", "<f8"), ("before", "<f8"), ("backoff", "<f8")])
WORD_FIGURES = ("count", "before", "once", "twice", "more")


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def token_pairs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a lot, the word before it (or START), itself, and its text's row.

    The tokens of a text are its words and END.
    """
    words, first = word_hashes(data, bounds)
    n = len(bounds) - 1
    row = np.repeat(np.arange(n), np.diff(first) + 1)
    tokens = np.insert(words, first[1:], END)
    before = np.concatenate((tokens[:1], tokens[:-1]))
    before[first[:-1] + np.arange(n)] = START
    return before, tokens, row


def _merge(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal pairs; the result is sorted by the first word."""
    order = np.lexsort((second, first))
    first, second, n = first[order], second[order], n[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    return first[starts], second[starts], np.add.reduceat(n, starts) if len(starts) else n


def _count_pairs(shards: int):
    """Texts to rows (shard, first, second, n) of packed arrays, equal pairs merged."""
    def send(first, second, n) -> Iterator[pa.RecordBatch]:
        shard = (pair_key(first, second) % np.uint64(shards)).astype(np.min_scalar_type(shards))
        order = np.argsort(shard, kind="stable")
        found, starts = np.unique(shard[order], return_index=True)
        for i, own in zip(found.tolist(), np.split(order, starts[1:])):
            yield pa.record_batch([pa.array([i], pa.int64())] + [pa.array([part[own].tobytes()]) for part in (first, second, n)],
                                  ["shard", "first", "second", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, bounds in lots(batch.column(0)):
                before, tokens, _ = token_pairs(data, bounds)
                held.append((before, tokens, np.ones(len(tokens), np.uint64)))
                size += len(tokens)
                if size > HELD_PAIRS:
                    yield from send(*_merge(*map(np.concatenate, zip(*held))))
                    held, size = [], 0
        if held:
            yield from send(*_merge(*map(np.concatenate, zip(*held))))
    return run


def _write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write under a name of this attempt first, so a repeated task replaces whole files only."""
    system, path = pyarrow.fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    attempt = f"{path}/{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out:
        out.write(memoryview(array).cast("B") if len(array) else b"")
    system.move(attempt, f"{path}/{name}")


def _map_array(folder: str, name: str, kind: np.dtype) -> np.ndarray:
    """The array ``name``, memory-mapped; empty if no shard wrote it."""
    system, path = pyarrow.fs.FileSystem.from_uri(folder)
    size = system.get_file_info(f"{path}/{name}").size
    if not size:
        return np.zeros(0, kind)
    if isinstance(system, pyarrow.fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(f"{path}/{name}") as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, kind, "r")


def _store_pairs(folder: str):
    """Add up one shard, store it, and pass on the figures of its words."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, new = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                parts.append([np.frombuffer(batch.column(name)[i].as_buffer(), "<u8")
                              for name in ("first", "second", "n")])
                new += len(parts[-1][0])
                if new > max(HELD_PAIRS, len(parts[0][0])):
                    parts, new = [_merge(*map(np.concatenate, zip(*parts)))], 0
        first, second, n = _merge(*map(np.concatenate, zip(*parts)))
        stored = np.empty(len(n), PAIR)
        stored["key"], stored["n"] = pair_key(first, second), n
        stored.sort(order="key")
        _write_array(folder, f"pairs-{key[0].as_py()}", stored)

        words, place = np.unique(np.concatenate((second, first)), return_inverse=True)
        after, ahead = place[:len(n)], place[len(n):]
        figures = [np.bincount(after, n, len(words)), np.bincount(after, minlength=len(words))]
        figures += [np.bincount(ahead[chosen], minlength=len(words)) for chosen in (n == 1, n == 2, n > 2)]
        of_counts = [np.count_nonzero(n == i) for i in range(1, 5)]
        columns = [np.concatenate((f, [x])).astype(np.int64) for f, x in zip(figures, [*of_counts, 0])]
        words = np.concatenate((words, np.array([TOTALS])))
        for at in range(0, len(words), 1 << 16):
            yield pa.record_batch([pa.array(words.view(np.int64)[at:at + (1 << 16)])]
                                  + [pa.array(c[at:at + (1 << 16)]) for c in columns], ["word", *WORD_FIGURES])
    return run


def _store_words(folder: str, discounts: list[float]):
    """Rows of word figures, all of one shard, to a sorted array with back-off weights."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        count, before, once, twice, more = (rows.column(name).to_numpy().astype(np.float64) for name in WORD_FIGURES)
        stored = np.empty(rows.num_rows, WORD)
        stored["key"] = rows.column("word").to_numpy().view(np.uint64)
        stored["count"], stored["before"] = count, before
        stored["backoff"] = discounts[0] * once + discounts[1] * twice + discounts[2] * more
        stored.sort(order="key")
        _write_array(folder, f"words-{key[0].as_py()}", stored)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([rows.num_rows])], ["shard", "words"])
    return run


def discounts_of(n: list[int]) -> list[float]:
    """The three discounts of modified Kneser-Ney from how many pairs occur 1 to 4 times.

    Where a corpus is too small to estimate one, it takes the usual half of its bound.
    """
    n1, n2 = n[0], n[1]
    share = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    return [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.05), i - 0.05) if n[i - 1] and n[i] else i / 2 for i in (1, 2, 3)]


@dataclass(frozen=True)
class BigramModel:
    """Where a trained model lies, and its totals: tokens, distinct tokens, distinct pairs, texts.

    ``discounts`` apply to pairs; ``single_discounts`` to how many words precede a word, with
    ``spread`` the share of probability they set free for all words alike.
    """

    folder: str
    shards: int
    discounts: list[float]
    single_discounts: list[float]
    spread: float
    tokens: int
    vocabulary: int
    pairs: int
    texts: int


def train(docs: DataFrame, text_col: str = "text", texts_per_shard: int = TEXTS_PER_SHARD) -> BigramModel:
    """Count all texts of ``docs`` and store the model in the session's shared folder.

    NULL and empty texts count as a text without words, that is one END token. An empty table
    gives a model under which all tokens are equally likely.
    """
    # A power of two, so that signed and unsigned hashes fall into the same shards.
    shards = 1 << (docs.count() // texts_per_shard).bit_length()
    folder = scratch_path(docs.sparkSession, "bigrams")
    pairs = (docs.select(F.col(text_col).cast("string").alias("text"))
             .mapInArrow(_count_pairs(shards), "shard long, first binary, second binary, n binary"))
    columns = ", ".join(f"{name} long" for name in WORD_FIGURES)
    figures = pairs.groupBy("shard").applyInArrow(_store_pairs(folder), f"word long, {columns}")
    words = materialize(figures.groupBy("word").agg(*[F.sum(name).alias(name) for name in WORD_FIGURES]), "bigram-words")
    real = words.where(F.col("word") != int(TOTALS))
    of_pairs = words.where(F.col("word") == int(TOTALS)).first()
    discounts = discounts_of([of_pairs[name] for name in WORD_FIGURES[:4]] if of_pairs else [0] * 4)
    row = real.agg(F.sum("count").alias("tokens"), F.sum("before").alias("pairs"), F.count_if(F.col("count") > 0).alias("vocabulary"),
                   F.sum(F.when(F.col("word") == int(END), F.col("count"))).alias("texts"),
                   *[F.count_if(F.col("before") == i).alias(f"before_{i}") for i in range(1, 5)]).first()
    before = [row[f"before_{i}"] for i in range(1, 5)]
    single, pairs_seen = discounts_of(before), row["pairs"] or 0
    freed = single[0] * before[0] + single[1] * before[1] + single[2] * (row["vocabulary"] - before[0] - before[1])
    (real.groupBy(F.pmod("word", F.lit(shards)).alias("shard"))
     .applyInArrow(_store_words(folder, discounts), "shard long, words long").write.format("noop").mode("overwrite").save())
    return BigramModel(folder, shards, discounts, single, freed / pairs_seen if pairs_seen else 1.0, row["tokens"] or 0,
                       row["vocabulary"], pairs_seen, row["texts"] or 0)


class _Lookup:
    """The arrays of a model, mapped when first needed."""

    def __init__(self, model: BigramModel):
        self.model, self.arrays = model, {}

    def find(self, table: str, kind: np.dtype, keys: np.ndarray) -> np.ndarray:
        """The stored row of each key; zeros where there is none."""
        distinct, place = np.unique(keys, return_inverse=True)
        found = np.zeros(len(distinct), kind)
        shard = (distinct % np.uint64(self.model.shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(self.model.shards + 1))
        for i in np.flatnonzero(np.diff(edges)):
            name = f"{table}-{i}"
            if name not in self.arrays:
                self.arrays[name] = _map_array(self.model.folder, name, kind)
            stored, own = self.arrays[name], order[edges[i]:edges[i + 1]]
            if len(stored):
                at = np.minimum(np.searchsorted(stored["key"], distinct[own]), len(stored) - 1)
                hit = stored["key"][at] == distinct[own]
                found[own[hit]] = stored[at[hit]]
        return found[place]

    @staticmethod
    def _discount(n: np.ndarray, discounts: list[float]) -> np.ndarray:
        return np.array([0.0, *discounts])[np.minimum(n, 3).astype(np.int64)]

    def probabilities(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token after the word before it, and the token's count."""
        model = self.model
        word, context = self.find("words", WORD, tokens), self.find("words", WORD, before)
        n = self.find("pairs", PAIR, pair_key(before, tokens))["n"].astype(np.float64)
        single = word["before"] - self._discount(word["before"], model.single_discounts)
        single = single / max(model.pairs, 1) + model.spread / (model.vocabulary + 1)
        seen = np.where(before == START, model.texts, context["count"])
        with np.errstate(divide="ignore", invalid="ignore"):
            paired = (n - self._discount(n, model.discounts) + context["backoff"] * single) / seen
        return np.where(seen > 0, paired, single), word["count"]


def score(docs: DataFrame, model: BigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every row of ``docs``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of single
    words with one added to every count; n_known counts tokens seen in training. A NULL or
    empty text has one token, its end. The perplexity is 10 ** (-score / n_tokens).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(model)
        for batch in batches:
            for at, data, bounds in lots(batch.column(1)):
                n = len(bounds) - 1
                before, tokens, row = token_pairs(data, bounds)
                chance, count = lookup.probabilities(before, tokens)
                base = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))
                yield pa.record_batch([
                    batch.column(0).slice(at, n), pa.array(np.bincount(row, minlength=n)),
                    pa.array(np.bincount(row[count > 0], minlength=n)), pa.array(np.bincount(row, base, n)),
                    pa.array(np.bincount(row, np.log10(chance), n))], ["id", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("id", id_col))


def is_held_out(id_: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents`` under a model trained on six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
