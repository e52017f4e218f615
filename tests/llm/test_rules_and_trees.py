"""Line rules, prefix trees and manifests against plain-Python versions, over small rows made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from docnest.llm import line_rules, merkle, prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The {0}a walked {0}b along {0}c the {0}d river {0}e until {0}f dark."
DOC_SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, root string, n_words int"


def prose(n, start=0):
    return "\n".join(PROSE.format(i) for i in range(start, start + n))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


DOCS = [
    (1, prose(6)), (2, prose(4) + "\nHome | News | Contact\n" + prose(1, 9)), (3, None), (4, ""), (5, " \n\t "),
    (6, "home | news | contact | about | " * 20), (7, "BUY!! NOW!! " + "###cheap $$$stuff " * 40), (8, "again " * 90),
    (9, prose(5) + "\n" + prose(1)), (10, "We use a partner. Accept cookies to go on.\n" + prose(5)),
    (11, "no sentence ends here " + " ".join(f"w{i}" for i in range(80))), (12, prose(3000)), (12, prose(6)), (None, prose(6)),
    (13, "é ß 漢字 " * 3 + prose(5)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "b", "a", "é", ""][n % 5], "en", n, "clash", 7) for n, (i, text) in enumerate(DOCS)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def measures(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    told = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(told) - len(set(told)), len(covered))


def test_measures_and_verdicts(docs):
    judged = line_rules.judge_documents(docs)
    assert set(judged.columns) == set(docs.columns) | {"word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text",
                                                       "base_failed", "kept"}
    rows = judged.collect()
    assert len(rows) == len(DOCS)
    for row in rows:
        expected = measures(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 50 or expected[4] > 0.5 * expected[0])
        lost = 1 - len("".join(WORD.findall(row.clean_text))) / max(1, row.word_chars)
        assert row.kept == (not row.base_failed and lost <= 0.5)
    assert {r.doc_id for r in rows if not r.kept} == {3, 4, 5, 6, 7, 8, 11}


@pytest.mark.parametrize("line, fails", [
    ("", False), ("It rained.", False), ("He said: \"go home.\"", False), ("No end", True), ("Home | News | About us.", True),
    ("All rights reserved.", True), (prose(3).replace("\n", " ") + " All rights reserved.", False), ("WIN!! BIG!! NOW!!", True), ("¿Qué hora es?", False)])
def test_line_rules(spark, line, fails):
    found = spark.createDataFrame([(line,)], "line string").select(line_rules.line_fails(line_rules.F.col("line"))).first()
    assert found[0] == fails


def test_clean_documents_lose_failing_lines_only(docs, spark):
    cleaned = line_rules.clean_documents(docs)
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[2] == prose(4) + "\n" + prose(1, 9) and texts[10] == prose(5)
    assert line_rules.clean_documents(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


TURNS = [  # conversation, turn, role, text: made-up chats that share their starts
    *[(c, t, "user", f"turn {t}") for c in (3, 4, 5) for t in range(c)],
    *[(c, t, "user", "same") for c in (8, 9) for t in range(11)], (9, 12, "user", "one more"), (9, 12, "user", "one more"),
    (5000, 1, "user", "turn 0"), (20, None, None, None), (20, 1, "assistant", "é" * 50), (21, None, "", ""), (None, 1, "user", "lost"),
    (-6, 0, "user", "turn 0"), (-6, 1, "user", "x"), (-7, 0, "user", "turn 0"), (-7, 1, "user", "x"),
]


def expected_trie(turns, ids):
    whole = {c: [] for c in ids}
    for c, turn, role, text in turns:
        if c is not None:
            whole.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: [(role, text) for *_, role, text in sorted(own)] for c, own in whole.items()}
    members = defaultdict(list)
    for c in sorted(whole):
        for depth in range(len(whole[c]) + 1):
            members[tuple(whole[c][:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    rows = set()
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = [str(c) for c in own if len(whole[c]) == len(node)]
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node],
                  sum(not children[other] for other in below), saved, sha(",".join(ends))))
    return rows


@pytest.mark.parametrize("columns", [1, 3, 8])
def test_prefix_trie(spark, monkeypatch, columns):
    """Few columns continue long conversations in further rows; the last case looks up crowded parents apart."""
    monkeypatch.setattr(prefix_trie, "CROWDED", 4 if columns == 8 else 0)
    monkeypatch.setattr(prefix_trie, "ID_BITS", 1)
    turns = spark.createDataFrame([(*row, "x") for row in TURNS], "conv_id long, turn int, role string, text string, depth string")
    silent = spark.createDataFrame([(100,), (3,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, silent, columns).collect()
    assert {tuple(row) for row in found} == expected_trie(TURNS, [100]) and len(found) == len(set(found))


def test_prefix_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def hash_tree(nodes):
    """The root, and per leaf the runs around it as (before, after), from the leaf up."""
    ways, level = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            for slot, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    ways[leaf].append(("".join(n for n, _ in run[:slot]), "".join(n for n, _ in run[slot + 1:])))
            above.append((sha("".join(n for n, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        level = above
    return level[0][0], ways


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("height", [1, 3])
def test_manifest_proofs(spark, height):
    """Sources of 1 to 600 rows; every seventh text differs from the recorded one."""
    rows = [(i, f"text é {i}", source, None, i, "clash") for source, n in ((None, 17), ("a", 600), ("é", 1), ("", 16), ("b", 40))
            for i in range(n)] + [(3, "text é 3", "b", None, 3, "clash"), (None, None, "b", "en", None, "clash")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, root string")
    table = table.selectExpr("*", "CASE WHEN doc_id % 7 = 0 THEN 'changed' ELSE text END AS today")
    found = merkle.prove_documents(table, found={"text": "today"}, height=height).collect()
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[2]].append((row[0] is not None, row[0] or 0, leaf((row[0], row[2], row[3], row[4], row[1])), row))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    for source in sources:
        by_source[source].sort(key=lambda r: r[:3])
    trees = {source: hash_tree([r[2] for r in by_source[source]]) for source in sources}
    root, tops = hash_tree([trees[source][0] for source in sources])
    expected = Counter()
    for source, top in zip(sources, tops):
        for (*_, own, row), way in zip(by_source[source], trees[source][1]):
            changed = row[0] is not None and row[0] % 7 == 0
            folded = leaf((row[0], row[2], row[3], row[4], "changed")) if changed else own
            for before, after in way + top:
                folded = sha(before + folded + after)
            proof = "".join(before + after for before, after in way + top)
            expected[(row[0], own, trees[source][0], root, sha(proof), folded, not changed, proof)] += 1
    assert Counter(map(tuple, found)) == expected


def test_manifest_of_one_row_and_of_nothing(spark):
    one = spark.createDataFrame([(1, "x", None, None, None)], "doc_id long, text string, source string, lang string, n_chars int")
    row = merkle.prove_documents(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof == ""
    assert merkle.prove_documents(one.where("doc_id = 2")).count() == 0
