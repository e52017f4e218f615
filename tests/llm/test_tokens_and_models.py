"""Packing, language model, vector search and chat formats, over small rows made up for the tests."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docnest.llm import chat, grams, language_model, packing, templates, top_inner_products

TEXTS = ["Don't stop, river-bank 42 times!!", None, "", "  \t", "<|endoftext|> and <|ENDOFTEXT|>", "naïve Ünïcode… «quoted».",
         "ends with dots... and more!? (really)", " ".join(f"token{i}" for i in range(3000)), "repeat", "repeat"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "extra") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    capacity = 256
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, path, capacity=capacity).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(TEXTS):
        ids = b"".join(bytes(p.ids) for p in sorted(pieces[doc_id], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.doc_tokens == len(ids) // 4 for p in pieces[doc_id])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == capacity or end < capacity and end & (end - 1) == 0


def test_pieces_encode_like_whole_texts():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = np.random.default_rng(5)
    signs = [*"aAeEsStTlLvVmM'.,_-19½İΣσéÉñ中$ \t\n\x1c\x85\xa0\u0301\u0331\u200d—😀", "<|endoftext|>", "don't", "'LL", "ΑΣ"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 50))) for _ in range(5000)]
    found = packing.encode_documents(packing.PieceIds(tokenizer), texts, 2)
    for text, ids, whole in zip(texts, found, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == [*whole.ids, 2], text


def test_fill_finds_the_best_sum():
    rng = np.random.default_rng(2)
    for _ in range(200):
        capacity = int(rng.integers(5, 60))
        left = Counter(rng.integers(1, capacity + 1, rng.integers(1, 9)).tolist())
        lengths = sorted(left, reverse=True)
        chosen = packing.fill(lengths, left, capacity)
        assert not Counter(chosen) - left and chosen[0] == lengths[0]
        sums = {lengths[0]}
        for length in (left - Counter([lengths[0]])).elements():
            sums |= {s + length for s in sums if s + length <= capacity}
        assert sum(chosen) == max(sums)


def test_word_hashes_follow_words():
    texts = ["Hello wOrld  hello", "", None, "  x ", "hello", "a\x0bb\x1cc world ", "é É world", ""]
    words = [(text or "").encode().lower().split() for text in texts]
    (row, data, bounds), = grams.lots(pa.array(texts))
    hashes, first = grams.word_hashes(data, bounds)
    flat = sum(words, [])
    assert row == 0 and np.diff(first).tolist() == [len(w) for w in words]
    assert all((a == b) == (hashes[i] == hashes[j]) for i, a in enumerate(flat) for j, b in enumerate(flat))


def test_model_is_a_distribution_and_learns(spark):
    rng = np.random.default_rng(7)
    follow = {"the": ["river", "stone"], "river": ["runs", "bends"], "stone": ["rests"], "runs": ["the"], "bends": ["the"], "rests": ["the"]}

    def sentence():
        words = ["the"]
        while len(words) < 30:
            words.append(str(rng.choice(follow[words[-1]])))
        return " ".join(words)

    texts = [sentence() for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(docs.where("doc_id >= 10"), texts_per_shard=20)
    vocabulary = [w.encode() for w in follow]
    data = np.frombuffer(b" ".join(vocabulary), np.uint8)
    hashes, _ = grams.word_hashes(data, np.array([0, len(data)]))
    tokens = np.concatenate((hashes, [language_model.END, np.uint64(987654321)]))  # the last was never seen
    lookup = language_model._Lookup(model)
    for before in (*hashes, language_model.START, np.uint64(987654321)):
        chances, _ = lookup.probabilities(np.full(len(tokens), before), tokens)
        assert chances.min() > 0 and chances.sum() == pytest.approx(1, abs=1e-6)

    trained = Counter(w for text in texts[10:] for w in [*(text or "").split(), "</end>"])
    total, distinct = sum(trained.values()), len(trained)
    assert (model.tokens, model.vocabulary) == (total, distinct)
    scores = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert len(scores) == len(texts)
    for i, text in enumerate(texts):
        own = [*(text or "").split(), "</end>"]
        base = sum(math.log10((trained[w] + 1) / (total + distinct + 1)) for w in own)
        assert (scores[i].n_tokens, scores[i].n_known) == (len(own), sum(w in trained for w in own))
        assert scores[i].base_score == pytest.approx(base)
    assert all(scores[i].score > 0.5 * scores[i].base_score for i in range(10))


def plain_kneser_ney(training):
    """log10 probability of a text under interpolated modified Kneser-Ney over word pairs, as the textbook gives it."""
    def discounts(counts):
        n = Counter(counts)
        share = n[1] / (n[1] + 2 * n[2])
        by_count = [0] + [i - (i + 1) * share * n[i + 1] / n[i] for i in (1, 2, 3)]
        assert all(0.05 < d < i - 0.05 for i, d in enumerate(by_count) if i)
        return lambda count: by_count[min(count, 3)]

    def pairs_of(text):
        words = ["</start>", *(text or "").lower().split(), "</end>"]
        return list(zip(words, words[1:]))

    pairs = Counter(pair for text in training for pair in pairs_of(text))
    after, before, context = defaultdict(list), Counter(), Counter()
    for (first, second), n in pairs.items():
        after[first].append(n)
        before[second] += 1
        context[first] += n
    of_pair, of_word = discounts(pairs.values()), discounts(before.values())
    spread = sum(map(of_word, before.values())) / len(pairs)

    def chance(first, second):
        single = (before[second] - of_word(before[second])) / len(pairs) + spread / (len(before) + 1)
        if not context[first]:
            return single
        n = pairs[first, second]
        return (n - of_pair(n) + sum(map(of_pair, after[first])) * single) / context[first]

    return lambda text: sum(math.log10(chance(*pair)) for pair in pairs_of(text))


def test_scores_equal_plain_kneser_ney(spark):
    rng = np.random.default_rng(12)
    texts = [" ".join(f"W{int(w)}" for w in rng.zipf(1.3, rng.integers(0, 60)) if w < 400) for _ in range(250)] + [None, "never seen W1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(docs.where("doc_id < 200"), texts_per_shard=60)
    expected = plain_kneser_ney(texts[:200])
    for row in language_model.score(docs, model).collect():
        assert row.score == pytest.approx(expected(texts[row.doc_id]), rel=1e-6)


def test_model_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(none, language_model.train(none)).collect() == []


def test_held_out_fold(spark):
    found = spark.range(200).select("id", language_model.is_held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 7 == 2) for r in found)


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_search_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(top_inner_products, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(top_inner_products, "QUERY_ROWS", 7)
    rng = np.random.default_rng(11)
    vectors = [v.tolist() for v in rng.normal(size=(150, 12)).astype(np.float32)]
    vectors[3], vectors[4] = vectors[0], vectors[0]  # ties
    odd = [None, [float("nan")] * 12, [None] * 12, [float("inf")] * 12]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    whole = top_inner_products.scaled_vectors(rows, "vec_id", "embedding")
    found = top_inner_products.top_inner_products(whole, whole.where("id % 10 = 0"), k=5).collect()
    exact = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64)
    expected = []
    for query in range(0, 150, 10):
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(150), -scores)) if i != query][:5]
        expected += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected
    assert top_inner_products.top_inner_products(whole.limit(0), whole.limit(0)).collect() == []


def test_search_over_huge_and_uneven_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1e8, 0.5, 3.0]), (3, [-2e12]), (4, []), (5, [1e300, -1e300]), (6, [0.5, 0.5, 0.5, 0.5])]
    whole = top_inner_products.scaled_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector")
    low, high = -2 ** 63, 2 ** 63 - 1
    scaled = {i: [min(max(math.floor(x * 256), low), high) for x in v] for i, v in rows}
    expected = []
    for query, own in scaled.items():
        scores = {i: min(max(sum(a * b for a, b in zip(own, v)), low), high) for i, v in scaled.items() if i != query}
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:3], 1)]
    assert sorted(map(tuple, top_inner_products.top_inner_products(whole, whole, k=3).collect())) == expected


def test_search_stops_before_the_lowest_impacts(spark, data_root):
    """Every query is proven done with levels to spare, and a few of the vectors are left to rescore."""
    rows = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    vectors = np.array([r.vector for r in top_inner_products.scaled_vectors(rows, "vec_id", "embedding").orderBy("id").collect()])
    index, queries = top_inner_products.ImpactIndex(vectors), vectors[::50]
    read = {}
    for i, members, level in index.possible(queries, 6):
        exact = vectors @ queries[i]
        assert set(np.flatnonzero(exact >= np.sort(exact)[-6])) <= set(members)
        read[i] = level, len(members)
    assert len(read) == len(queries)
    assert all(level > 0 and members <= len(vectors) / 16 for level, members in read.values())


# Made up: turns whose texts hold marks that chat formats use, and odd values.
TURNS = [(1, 2, "assistant", "</s>[INST] <|end|> 100%7C"), (1, 1, "user", "<|assistant|>hi"), (2, 1, None, None),
         (2, None, "assistant", "early"), (2, 1, "assistant", "same\nturn"), (2, 1, "assistant", "same\nturn"), (None, 1, "user", "lost")]


def test_conversations_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    read = {k: chat.read_back(r.formatted) for k, r in formatted.items()}
    assert read == {1: [("user", "<|assistant|>hi"), ("assistant", "</s>[INST] <|end|> 100%7C")], None: [("user", "lost")],
                    2: [("assistant", "early"), ("", ""), ("assistant", "same\nturn"), ("assistant", "same\nturn")]}
    for key, row in formatted.items():
        under_loss = [chat.unescape(row.formatted[s.start:s.end]) for s in row.loss_spans]
        assert under_loss == [text for role, text in read[key] if role == "assistant"]
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).collect() == []


def test_templates():
    render = templates.compile_template(
        "{% for m in list %}{% if m.kind == 'a' and not m.off %}A{{ m.text | trim | upper }}{% elif m.kind != 'b' %}?{% else %}"
        "{% generation %}{{ '[' + m.text + ']' }}{% endgeneration %}{% endif %}{% endfor %}{{ 'x' + 'y' | upper }}")
    text, spans = render(list=[{"kind": "a", "off": "", "text": " q "}, {"kind": "b", "text": "zz"}, {"kind": "c", "text": ""}])
    assert text == "AQ[zz]?xY" and [text[a:b] for a, b in spans] == ["[zz]"]
    folded = templates.fold(templates.parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}gone{% endif %}d"), {})
    assert [part.parts[0].value for part in folded.parts] == ["abcd"]


@pytest.mark.parametrize("template", [
    "{% for x in %}{% endfor %}", "{% if a %}", "{{ a.b() }}", "{{ __import__('os') }}", "{% include 'x' %}", "{{ a | unknown }}", "{% endif %}"])
def test_unsound_templates_are_refused(template):
    with pytest.raises(templates.TemplateError):
        templates.compile_template(template)
