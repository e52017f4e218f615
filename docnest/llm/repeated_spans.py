"""Removing long passages that occur more than once, byte by byte.

A byte goes when some string of ``length`` bytes covering it also starts elsewhere, in
another document or the same one. Sorting all suffixes of a corpus would need many times its
size, so suffixes are sorted only where a repeat is possible:

1. Every window of ``length`` bytes is represented by its rarest-looking inner gram (the one
   with the smallest hash). Neighbouring windows mostly share it, so a text yields one
   *stretch* of windows for every few dozen bytes. Equal windows have equal grams.
2. Stretches are counted by gram. A gram found once rules out its whole stretch. Where all
   stretches of a gram are equal, each is a repeat as a whole.
3. The remaining stretches, mostly at the ends of repeated passages, are sent out with their
   bytes, copies merged. There, bucket-pointer refinement finds the repeated windows: suffixes
   start in buckets by their first eight bytes, and every round sorts the suffixes of a
   bucket by the bucket identifiers found further on, doubling the compared length.
4. A passage followed by different text in every document gives one gram as many different
   stretches as there are documents. The stretches of such a crowded gram are taken apart into
   windows, which meet their equals by hash, so no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.llm.grams import byte_grams, lots
from docnest.llm.text import read_table
from docnest.operators.lookup import bounded_broadcast
from docnest.operators.materialize import materialize

LENGTH = 200
GRAM = 32
# Bytes of stretches refined together.
REFINED_BYTES = 1 << 21
# A gram with more stretches than this is crowded.
CROWD = 4096


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value among each ``width`` neighbours, by doubling."""
    best, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        later = values[step:] < values[:-step]
        best = np.where(later, best[step:], best[:-step])
        values = np.where(later, values[step:], values[:-step])
        size += step
    return best


def stretches(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text row, gram hash, first window, last window) of each stretch in a lot of texts.

    Windows are given by their first byte in the lot; none crosses from one text to the next.
    """
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    if len(data) < length:
        return row[:0], np.zeros(0, np.uint64), row[:0], row[:0]
    grams = byte_grams(data, gram)
    chosen = smallest_in_window(grams, length - gram + 1)
    inside = row[:len(chosen)] == row[length - 1:]
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (row[1:len(chosen)] != row[:len(chosen) - 1])
    first = np.flatnonzero(new & inside)
    closes = np.ones(len(chosen), bool)
    closes[:-1] = new[1:] | ~inside[1:]
    return row[first], grams[chosen[first]], first, np.flatnonzero(closes & inside)


def _list_stretches(length: int, gram: int):
    """Rows (id, version, text) to their stretches, windows counted from the start of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in lots(batch.column(2)):
                row, grams, first, last = stretches(data, bounds, length, gram)
                raw = data.tobytes()
                whole = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())],
                                 np.uint64)
                rows = pa.array(at + row)
                yield pa.record_batch([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(grams.view(np.int64)),
                    pa.array(whole.view(np.int64)), pa.array((first - bounds[row]).astype(np.int32)),
                    pa.array((last - bounds[row]).astype(np.int32))], ["id", "version", "gram", "whole", "first", "last"])
    return run


def repeated_windows(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes occur more than once.

    ``copies`` says how often each text occurs. Suffixes are put into buckets by their first
    eight bytes and refined by the buckets of later suffixes until ``length`` bytes agree.
    """
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    n = int(ends[-1])
    words = np.zeros(n, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | data[i:n + i]
    bucket = np.zeros(n + length, np.int64)
    bucket[:n] = np.unique(words, return_inverse=True)[1] + 1
    active, compared = np.arange(n), 8
    while compared < length:
        step = min(compared, length - compared)
        active = active[np.bincount(bucket[active])[bucket[active]] > 1]  # the others are unlike any already
        pair = bucket[active] << 32 | bucket[active + step]
        bucket[active] = np.unique(pair, return_inverse=True)[1] + (int(bucket.max()) + 1)
        compared += step
    inside = np.arange(n) + length <= np.repeat(ends, sizes)
    bucket = bucket[:n]
    weight = np.bincount(bucket[inside], np.repeat(copies, sizes)[inside], int(bucket.max()) + 1)
    repeated = inside & (weight[bucket] > 1)
    return [repeated[e - s:e - length + 1] for s, e in zip(sizes, ends)]


def _refine(length: int):
    """Rows (gram, body, copies) sorted by gram, to spans (gram, whole, first, last) of repeated windows."""
    def spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bodies = rows.column("body").to_pylist()
        found = repeated_windows(bodies, rows.column("copies").to_numpy(), length)
        out = []
        for i, hits in enumerate(found):
            edge = np.flatnonzero(np.diff(np.concatenate(([0], hits.astype(np.int8), [0]))))
            out.append((np.full(len(edge) // 2, i), edge[::2], edge[1::2] - 1))
        row, first, last = map(np.concatenate, zip(*out))
        chosen = rows.take(pa.array(row)).combine_chunks()
        yield from pa.table([chosen.column("gram"), chosen.column("whole"), pa.array(first), pa.array(last)],
                            ["gram", "whole", "from", "to"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            size += batch.column("body").nbytes
            if size > REFINED_BYTES:
                grams = held.column("gram").to_numpy()
                cut = int(np.flatnonzero(grams != grams[-1])[-1]) + 1 if (grams != grams[-1]).any() else 0
                if cut:  # all stretches of a gram stay together
                    yield from spans(held.slice(0, cut))
                    held = held.slice(cut)
                    size = sum(len(b) for b in held.column("body").to_pylist())
        if held is not None and held.num_rows:
            yield from spans(held)
    return run


def _cut_stretches(length: int):
    """Rows (text, places) to the bytes of the stretches at these places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = (batch.column("text")[i].as_py() or "").encode()
                places = batch.column("places")[i].as_py()
                yield pa.record_batch(
                    [pa.array([p[name] for p in places], pa.int64()) for name in ("gram", "whole", "copies")]
                    + [pa.array([text[p["first"]:p["last"] + length] for p in places], pa.binary())],
                    ["gram", "whole", "copies", "body"])
    return run


def _hash_windows(length: int):
    """Rows (gram, whole, copies, body) to the hash and place of every window of the body."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for first in range(0, whole_batch.num_rows, 1024):
                batch = whole_batch.slice(first, 1024)
                bodies = batch.column("body").to_pylist()
                n = np.array([len(body) - length + 1 for body in bodies])
                hashes = np.array([xxhash.xxh3_64_intdigest(body[i:i + length])
                                   for body in bodies for i in range(len(body) - length + 1)], np.uint64)
                rows = pa.array(np.repeat(np.arange(len(n)), n))
                place = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n)
                yield pa.record_batch([batch.column(name).take(rows) for name in ("gram", "whole", "copies")]
                                      + [pa.array(hashes.view(np.int64)), pa.array(place.astype(np.int32))],
                                      ["gram", "whole", "copies", "window", "place"])
    return run


def _count_windows(bodies: DataFrame, length: int) -> DataFrame:
    """Spans (gram, whole, from, to) of repeated windows, as refinement finds them, by counting.

    Equal windows are added up before they are sent anywhere, so a very common one is no
    burden to the task that counts it.
    """
    windows = materialize(bodies.mapInArrow(
        _hash_windows(length), "gram long, whole long, copies long, window long, place int"), "windows")
    repeated = materialize(windows.groupBy("gram", "window").agg(F.sum("copies").alias("n")).where("n > 1").drop("n"),
                           "repeated-windows")
    return (windows.join(bounded_broadcast(repeated, repeated.count()), ["gram", "window"])
            .groupBy("gram", "whole").agg(F.array_sort(F.collect_list(F.col("place").cast("long"))).alias("places"))
            .select("gram", "whole", F.inline(F.arrays_zip(
                F.expr("filter(places, (p, i) -> i = 0 OR get(places, i - 1) < p - 1)").alias("from"),
                F.expr("filter(places, (p, i) -> i = size(places) - 1 OR get(places, i + 1) > p + 1)").alias("to")))
                    .alias("from", "to")))


def _remove(length: int):
    """Rows (id, text, windows) to the text without the bytes those windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, windows in zip(batch.column("text"), batch.column("windows")):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int64)
                for window in windows.as_py() or ():
                    change[window["from"]] += 1
                    change[window["to"] + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                rows.append((len(raw), int(gone.sum()), starts, raw[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch([batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                                  ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                          gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` holds the remaining bytes of the text in UTF-8; a cut may fall inside a
    character. All strings are judged on the input, not on what is left. NULL counts as
    empty, and texts shorter than ``length`` stay whole. Rows repeating an id are texts of
    their own. Other columns are ignored. Stretches of grams with more than ``crowd`` of them
    are compared window by window; results are the same.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    found = materialize(texts.mapInArrow(
        _list_stretches(length, gram), f"id {id_type}, version long, gram long, whole long, first int, last int"), "stretches")
    grams = materialize(found.groupBy("gram").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
                        .where("n > 1").select("gram", F.expr("low = high").alias("alike"), (F.col("n") > crowd).alias("crowded")),
                        "repeated-grams")
    members = materialize(found.join(grams, "gram"), "repeated-stretches")

    mixed = members.where("NOT alike")
    spans = (_bodies(texts, mixed.where("NOT crowded"), length).repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_refine(length), "gram long, whole long, from long, to long"))
    if not grams.where("crowded AND NOT alike").isEmpty():
        spans = spans.unionByName(_count_windows(_bodies(texts, mixed.where("crowded"), length), length))
    windows = (mixed.join(spans, ["gram", "whole"])
               .select("id", "version", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to"))
               .unionByName(members.where("alike").select("id", "version", F.col("first").cast("long").alias("from"),
                                                          F.col("last").cast("long").alias("to"))))
    by_text = windows.groupBy("id", "version").agg(F.collect_list(F.struct("from", "to")).alias("windows"))
    return (_with_text(texts, by_text, "left").select("id", "text", "windows")
            .mapInArrow(_remove(length), f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def _bodies(texts: DataFrame, members: DataFrame, length: int) -> DataFrame:
    """(gram, whole, copies, body) of every different stretch, cut from one text that holds it."""
    places = (members.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("id", "version", "first", "last")).alias("at"))
              .groupBy("at.id", "at.version")
              .agg(F.collect_list(F.struct("gram", "whole", "copies", "at.first", "at.last")).alias("places")))
    return (_with_text(texts, places, "inner").select("text", "places")
            .mapInArrow(_cut_stretches(length), "gram long, whole long, copies long, body binary"))


def _with_text(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found to its text; rows repeating id and text all match."""
    found = found.withColumnsRenamed({"id": "__id", "version": "__version"})
    return texts.join(found, texts["id"].eqNullSafe(found["__id"]) & (texts["version"] == found["__version"]), how)


def repeated_spans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all ``documents`` without their repeated passages."""
    cleaned = remove_repeated_spans(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
