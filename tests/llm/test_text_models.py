"""Collocations, fill-in-the-middle and the language model against plain versions, on small made-up texts."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerograph.llm import collocations, infill, language_model as lm

# the last two columns are named like results
DOCS = "doc_id long, lang string, text string, n long, score string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = "the of and in port harbour light house sea wind éclair Straße 日本 x1 <S".split()
    texts = [" ".join(draw.choices(words, [9, 7, 6, 5, 3, 3, 3, 3, 2, 2, 2, 1, 1, 1, 0.2], k=draw.randrange(1, 60))) for _ in range(300)]
    texts = [re.sub(" light ", draw.choice([", light ", "\tLight  ", " light\n", " light "]), t) for t in texts] + ["old light house by the sea"] * 40
    odd = [(1000, None, None), (1001, "en", ""), (1002, "en", " \n\t"), (1003, "fr", "<P> has a mark"), (None, "en", "no id here"), (None, None, "no id here"),
           (7, "en", texts[7]), (7, "en", texts[7]), (1004, "fr", "wortohneende" * 5000), (1005, "de", "...!?;;"), (1006, "", "a b")]
    return [(i, ["en", "fr", None][i % 5 % 3], t, 1, "x") for i, t in enumerate(texts)] + [(*r, None, None) for r in odd]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, top, percent):
    total, count, out = collections.Counter(), collections.defaultdict(collections.Counter), []
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, n in count.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= percent * frequent[p[i:i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top, percent, task_rows", [(10, 50, 100, 10**6), (5, 2000, 80, 100), (3, 7, 100, 300)])
def test_collocations(docs, rows, least, top, percent, task_rows):
    # with few rows to a task, words are common and their phrases counted in several tasks
    found = collocations.collocations(docs, least, top, percent, task_rows)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, top, percent)


def test_no_collocations(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0 == collocations.collocations(docs, least=10**6).count()


def test_scores_beyond_64_bits(spark):
    big = 10**13
    row = spark.range(1).select(collocations.exact_score(*(F.lit(x) for x in (big, 10 * big, big + 1, big + 7)))).first()
    assert row[0] == 1000 * big * 10 * big // ((big + 1) * (big + 7))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 200_001])
def test_rotation_in_place(size):
    data = np.random.default_rng(size).integers(0, 256, size, np.uint8).tobytes()
    for cut in {0, size // 3, size}:
        buffer = bytearray(data)
        infill.rotate(buffer, 0, cut, size)
        assert buffer == data[cut:] + data[:cut]


def test_fill_in_middle(docs, rows):
    found = infill.restore(infill.fill_in_middle(docs, seed=3, percent=80, suffix_first_percent=50))
    want, forms = [], set()
    for i, _, text, *_ in rows:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        before, middle, after = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 80:
            want.append((i, len(units), "plain", None, None, text, text))
        elif h4 % 100 < 50:
            want.append((i, len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}", text))
        else:
            want.append((i, len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}", text))
        forms.add(want[-1][2])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str) and forms == {"plain", "psm", "spm"}
    assert infill.restore(infill.fill_in_middle(docs.limit(0))).count() == 0


@pytest.mark.parametrize("common_words", [lm.COMMON_WORDS, 20])
def test_text_probabilities(docs, rows, monkeypatch, common_words):
    monkeypatch.setattr(lm, "COMMON_WORDS", common_words)
    learn = F.col("doc_id") % 4 != 0
    model = lm.fit(docs, learn)
    assert common_words > 20 or 1 < len(model.common) <= 21
    texts = [(i, [*re.findall("[^ \t-\r]+", lowered(t)), None]) for i, _, t, *_ in rows]
    count = collections.Counter(w for i, words in texts if i is not None and i % 4 for w in words)
    n, distinct = sum(count.values()), len(count)
    want = [(i, len(words), sum(w in count for w in words), pytest.approx(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in words)))
            for i, words in texts]
    found = lm.score(docs, model).collect()
    by_place = lambda row: (str(row[0]), row[1], row[2])
    assert model.tokens == n and [tuple(r)[:4] for r in sorted(found, key=by_place)] == sorted(want, key=by_place)
    copies = [r for r in found if r.doc_id in range(300, 340, 4)]
    assert all(r.score <= 1e-9 for r in found) and copies and all(r.score > r.base_score / 2 for r in copies)


def test_counts_from_the_filter():
    codes = np.unique(np.random.default_rng(1).integers(1, 2**63, 60_000, np.int64)).astype(np.uint64)
    known, unknown, counts = codes[::2], codes[1::2], np.random.default_rng(2).zipf(1.5, len(codes[::2])).clip(1, 10**9)
    part = lm.filter_part(lm.short(known), counts)
    held = lm.CountFilter(np.array([len(part)]))
    held.blocks[:] = part
    told = held.counts(lm.short(known))
    # all is held, and never taken for rarer by more than the scale's coarseness, seldom for more frequent
    assert (told > 0).all() and (told >= counts / 1.25).all()
    assert (told > 1.25 * counts + 1).mean() < 0.03 and (held.counts(lm.short(unknown)) > 0).mean() < 0.03


def test_packed_codes_compress():
    grams = np.unique(lm.short(np.random.default_rng(5).integers(1, 2**63, 300_000, np.int64).astype(np.uint64) * np.uint64(2)))
    _, first, codes = lm.packed(grams, 7)
    assert len(first) == 7 and (lm.unpacked(pa.chunked_array([codes], pa.binary())) == grams).all()
    assert len(zlib.compress(b"".join(codes), 1)) < 4.5 * len(grams)


def test_a_filter_too_large_to_broadcast_tells_the_same(docs, monkeypatch):
    monkeypatch.setattr(lm, "PART_TOKENS", 1000)
    learn, by_place = F.col("doc_id") % 4 != 0, lambda row: (str(row[0]), *row[1:])
    whole, cut = lm.fit(docs, learn), lm.fit(docs, learn, max_bytes=100)
    assert whole.n_parts > 5 and whole.filter is not None and cut.filter is None
    want, found = (sorted(map(tuple, lm.score(docs, model).collect()), key=by_place) for model in (whole, cut))
    assert [r[:3] for r in found] == [r[:3] for r in want]
    assert [x for r in found for x in r[3:]] == pytest.approx([x for r in want for x in r[3:]])
    assert lm.score(docs.limit(0), cut).count() == 0


def test_a_model_of_nothing(docs):
    model = lm.fit(docs, F.lit(False))
    assert {(r.n_known, round(r.base_score, 6)) for r in lm.score(docs, model).collect()} == {(0, 0.0)}
    assert lm.score(docs.limit(0), lm.fit(docs.limit(0), F.lit(True))).count() == 0
