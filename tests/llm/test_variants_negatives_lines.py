"""Spelling variants, hard negatives and repeated lines against brute-force versions, odd rows included."""

import random
import re

import numpy as np
import pytest

from ledgerlake.llm import hard_negatives, line_dedup, spelling_variants


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_variants(words, ratio):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: best for w, others in near.items() if others
            and words[best := min(others, key=lambda v: (-words[v], v))] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_near_words_equal_a_full_comparison(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abß", k=rng.randint(1, 6))): rng.choice([1, 2, 15, 200, 3000]) for _ in range(300)}
    words |= {"é" * 5000: 7, "é" * 4999: 90, "x": 1}
    rows = [*words.items(), (None, 4), ("", 5)]
    split = [(w, n - 1) for w, n in rows if n > 1] + [(w, 1) for w, n in rows]
    got = [tuple(r) for r in spelling_variants.spelling_variants(spark.createDataFrame(split, "word string, n long"), 10).collect()]
    assert len(got) == len(words) and set(got) == expected_variants(words, 10)


def test_forms_are_followed_to_the_last(spark):
    words = {"walked": 1, "walker": 20, "talker": 300, "talkers": 5000, "stone": 2}
    got = {r.word: r.root for r in spelling_variants.spelling_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()}
    assert got == {"walked": "talkers", "walker": "talkers", "talker": "talkers", "talkers": "talkers", "stone": "stone"}


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße STRAßE straÞe × a×b", None, "", "naïve-naïve 日本naïve", "x" * 100_000, "x" * 100_000 + "1"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "n long, text string, word int")
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    got = {r.word: r.n for r in spelling_variants.word_counts(docs, min_chars=3, min_count=2).collect()}
    assert got == {w: runs.count(w) for w in runs if len(w) >= 3 and runs.count(w) > 1} and len(got) == 3
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs.limit(0))).collect() == []


@pytest.mark.parametrize("n, k, m", [(1, 1, 1), (33, 64, 70), (97, 101, 99), (0, 40, 40)])
def test_seven_products_make_the_whole_product(n, k, m):
    rng = np.random.default_rng(n)
    a, b = rng.integers(-2 ** 26, 2 ** 26, (n, k)), rng.integers(-2 ** 26, 2 ** 26, (k, m))
    assert (hard_negatives.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("anchor_rows, candidate_rows", [(512, 4096), (5, 7)])
def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch, anchor_rows, candidate_rows):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", candidate_rows)
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.integers(-1, 4, 5 - i % 2)], "abc"[i % 3], 1) for i in range(90)]
    rows += [(90, rows[0][1], "a", 1), (91, rows[0][1], "b", 1), (92, [], "a", 1), (93, [1.0] * 5, "alone", 1)]
    odd = [(94, None, "a", 1), (95, [1.0, None], "a", 1), (96, [float("nan")], "a", 1), (97, [float("inf")], "b", 1),
           (98, [1.0], None, 1), (None, [9.0], "a", 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label string, rank int")
    expected = set()
    for i, v, label, _ in rows:
        if i % 4 and i < 90:
            continue
        scored = sorted((-sum(256 * 256 * x * y for x, y in zip(v, w)), j, other) for j, w, other, _ in rows)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            expected |= {(i, j, rank, s[1], -p, -s[0]) for rank, s in enumerate(fitting, 1)}
    is_anchor = ("vec_id % 4 = 0 or vec_id >= 90")
    got = [tuple(r) for r in hard_negatives.hard_negatives(vectors.withColumn("anchor", spark_expr(is_anchor)), spark_expr("anchor")).collect()]
    assert len(got) == len(expected) and set(got) == expected and len(got) > 50
    assert hard_negatives.hard_negatives(vectors.limit(0), spark_expr("true")).collect() == []
    assert hard_negatives.hard_negatives(vectors, spark_expr("false")).collect() == []


def spark_expr(text):
    from pyspark.sql import functions as F
    return F.expr(text)


def test_rows_that_repeat_an_id_are_vectors_of_their_own(spark):
    vectors = spark.createDataFrame([(1, [2.0], 0)] * 2 + [(2, [1.5], 1)] * 2, "vec_id int, embedding array<double>, label int")
    got = [tuple(r) for r in hard_negatives.hard_negatives(vectors, spark_expr("vec_id = 1")).collect()]
    high, low = 4 * 65536, 3 * 65536
    assert sorted(got) == [(1, 1, 1, 2, high, low)] * 2 + [(1, 1, 2, 2, high, low)] * 2


LINE_TEXTS = [
    (5, "A shared line of text\nonly here, once and only\nshort\n"), (2, "  a SHARED line of text\t\r\nshort\n\nown own own own"),
    (7, "a shared line of text"), (3, None), (4, ""), (6, "own own own own\nÀ propos de rien\nown own own own"), (8, "à propos de rien\nÀ Propos de rien"),
    (9, "\n\n"), (1, "twice in here, yes\ntwice in here, yes"), (10, "twice in here, yes\n" * 3000 + "the end of it all"),
    (7, "twice in here, yes\na shared line of text\nshort"), (None, "the end of it all"), (5, "A shared line of text\nonly here, once and only\nshort\n"),
]


def without_repeats(texts, min_chars=10):
    seen, out = set(), []
    for i, text in texts:
        own, kept = set(), []
        lines = (text or "").split("\n")
        for line in lines:
            key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
            if len(key) < min_chars or key not in seen:
                kept.append(line)
                own.add(key)
        seen |= own
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def line_docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in LINE_TEXTS], "doc_id int, text string, row string, gone int, lines int").repartition(3)


@pytest.mark.parametrize("batches", [1, 5])
def test_lines_of_earlier_documents_go(line_docs, batches):
    ordered = sorted(LINE_TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    got = [tuple(r) for r in line_dedup.drop_repeated_lines(line_docs, batches=batches).collect()]
    assert sorted(got, key=str) == without_repeats(ordered)
    assert line_dedup.drop_repeated_lines(line_docs.limit(0), batches=batches).collect() == []


def test_runs_are_merged_and_carry_over_to_later_documents(spark):
    texts = [(i, "\n".join(f"line number {i * k % 97}" for k in range(1, 12))) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    runs = line_dedup.LineRuns(spark, fan_in=3, buckets=4)
    got = [tuple(r) for part in ("doc_id < 40", "doc_id >= 40")
           for r in line_dedup.drop_repeated_lines(docs.where(part), batches=4, runs=runs).collect()]
    assert sorted(got, key=str) == without_repeats(texts)
    assert [len(level) for level in runs.levels] == [2, 2]


def test_lines_are_compared_without_python(spark, line_docs):
    plan = line_dedup.drop_repeated_lines(line_docs.where("doc_id = 1"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
