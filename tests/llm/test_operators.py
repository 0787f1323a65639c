"""The corpus operators on small made-up tables with odd rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from aerograph.llm import (chat, components, inner_product, jaccard, lines, mixing, neighbours, privacy, toxicity, urls)

DOCS = "doc_id long, text string, source string, size long"  # size: an extra column named like a result
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split()


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(WORDS * 3)
    rows = [(1, long, "a", 7), (2, long.upper(), "a", 7), (3, long + " end", "b", None), (4, None, None, 1), (5, "", "b", 1),
            (6, " \n ", "c", 1), (7, "two words", "c", 1), (8, "two words", None, 1), (9, "nothing like the others at all", "a", 1),
            (9, "nothing like the others at all", "a", 1)]
    return spark.createDataFrame(rows, DOCS)


def empty(df):
    return df.limit(0)


def test_jaccard_groups(docs):
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.jaccard_groups(docs).collect())
    assert found == [(1, 14, 1), (2, 14, 1), (3, 15, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 1, 7), (8, 1, 7), (9, 4, 9), (9, 4, 9)]
    assert jaccard.jaccard_groups(empty(docs)).count() == 0


def test_one_of_each_group_of_near_copies_stays(spark):
    text, other = " ".join(WORDS * 2), "nothing like the others in any of its words at all"
    rows = [(1, text), (1, text), (None, text), (None, text + " end"), (2, text + " end"), (2, other), (None, "a b c d e f"), (None, "a b c d e f"),
            (3, None), (4, "")]
    table = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = collections.Counter((r.doc_id, r.text) for r in corpus_pipeline.without_near_copies(spark, table, "").collect())
    assert found == collections.Counter([(1, text), (2, other), (None, "a b c d e f"), (3, None), (4, "")])


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(1, 1), (None, 3)]
    found = dict(tuple(r) for r in components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 60)}}


def test_lines_keep_their_first_copy(spark):
    line = "the quick brown fox jumps over the lazy dog near the old stone bridge by the river"
    rows = [(1, f"{line}\n\nown line of one"), (2, f"{line}.\n\nown thing of two"), (3, line.upper()), (4, None), (5, ""), (6, "x\nx")]
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\nown thing of two", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("x", 1)}


def test_lines_of_an_empty_table_and_of_blank_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "\n \n")], "doc_id long, text string")
    assert lines.dedupe_lines(empty(rows)).count() == 0
    assert {r.doc_id: r.text for r in lines.dedupe_lines(rows).collect()} == {1: None, 2: "", 3: "\n \n"}


def test_texts_of_one_id_lose_only_their_own_repeats(spark):
    shared = "a line that several of the texts hold"
    rows = [(1, shared), (None, f"{shared}\nfirst words"), (None, f"second thing\n{shared}"), (2, f"{shared}\nthird of all"), (2, f"fourth item\n{shared}")]
    found = [r.text for r in lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted("\n".join(found).split()) == sorted(f"{shared} first words second thing third of all fourth item".split())


def test_a_sieve_lets_its_own_keys_pass_and_few_others(spark):
    keys = np.random.default_rng(9).integers(-2**63, 2**63 - 1, 20_000, np.int64)
    held = lines.sieve(spark.createDataFrame([(int(k),) for k in keys[:5000]], "line_key long"))
    passed = lines.sifted(keys, held)
    assert passed[:5000].all() and passed[5000:].mean() < 0.01
    assert not lines.sifted(keys, lines.sieve(spark.createDataFrame([], "line_key long"))).any()


def test_lines_of_one_template_meet_their_copies(spark):
    # made-up lines: all share a template, and only the two of each pair are alike
    draw = random.Random(3)
    word = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    template, texts = word(90), []
    for _ in range(600):
        own = word(10)
        texts += [template + own + word(10), template + own + word(10)]
    draw.shuffle(texts)
    pairs = {t[:100]: [i for i, other in enumerate(texts) if other[:100] == t[:100]] for t in texts}
    found = lines.dedupe_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    left = {r.doc_id for r in found.where("text != ''").collect()}
    # a pair shares no band with a chance of 3 per cent
    assert left >= {min(i, j) for i, j in pairs.values()} and len(left) <= 612


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 40), "abc"[i % 7 % 3]) for i in range(900)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target, sizes = collections.Counter(), {}, collections.Counter()
    for r in found:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        sizes[r.source_size] += r.size
        assert r.taken <= 2 * r.size
    assert all(size == total for size, total in sizes.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes))
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert mixing.mix_sources(docs).count() == 10
    assert mixing.mix_sources(empty(docs)).count() == 0


def test_personal_data(spark):
    # made-up addresses and numbers
    text = "é a@b.co_m@x.yy 1.2.3.4.5.6.7.8 1.2.3.256 card 4111 1111 1111 1111 +1 (415) 555-0100"
    rows = [(1, text), (2, None), (3, "9" * 3000 + "@" + "1." * 500)]
    rows += [(10 + i, f"line {i} Quentin writes to q@example.org about item{i}") for i in range(6)] + [(20 + i, f"other words{i}") for i in range(60)]
    found = {r.doc_id: r for r in privacy.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kinds = [(privacy.KINDS[s["kind"]], s["text"]) for s in found[1].base]
    assert kinds == [("email", "a@b.co"), ("email", "_m@x.yy"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0100")]
    assert found[2].base == [] and len(found) == len(rows)
    assert "Quentin" in [s["text"] for s in found[12].spans] and not found[25].spans


def test_a_name_beside_an_address_that_occurs_once(spark):
    # made-up name and address
    rows = [(0, "Please ask Quentin about this at q@example.org")] + [(i, f"Please ask someone about this at desk{i}") for i in range(1, 200)]
    found = {r.doc_id: r for r in privacy.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s["text"] for s in found[0].spans] == ["Quentin", "q@example.org"] and not found[7].spans


def test_short_names_beside_an_address(spark):
    # made-up names and addresses
    rows = [(0, "Please ask Ida about this at i@example.org"), (1, "Please ask 李雷 about this at l@example.org"), (2, None), (3, "")]
    rows += [(i, f"Please ask someone about this at desk{i}") for i in range(4, 200)]
    found = {r.doc_id: [s["text"] for s in r.spans] for r in privacy.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == ["Ida", "i@example.org"] and found[1] == ["李雷", "l@example.org"]
    assert not any(found[i] for i in range(2, 200))
    assert privacy.personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_urls(spark):
    rows = [(1, "http://A.net/x?y"), (2, "https://www.example.net/en/1"), (3, "http://b.example.com/de/"), (4, None), (5, "no url"),
            (6, "http://x.org/fr/a#b"), (7, "http://x.org"), (8, "ftp://net?q")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert found == {1: ("a.net", "/x", "net/", "block"), 2: ("www.example.net", "/en/1", "example.net/en/", "allow"),
                     3: ("b.example.com", "/de/", "example.com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("x.org", "/fr/a", "org/fr/", "allow"), 7: ("x.org", "", None, "allow"), 8: ("net", "", None, "allow")}


@pytest.mark.parametrize("window", [8, 1000])
def test_chats_read_back(spark, window):
    # made-up turns
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", r"<|end|> \l \n \\"), (1, 2, "assistant", "a b c\nd <|turn|>x"), (1, 3, "user", None),
            (1, 4, "assistant", "e f g h i j k l m"), (2, None, None, "x"), (2, 1, "assistant", ""), (2, 1, "assistant", "")]
    found = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), window, 4).collect()}
    for conv in (1, 2):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        told = "".join(f"{r}\n{t}\n" for r, t in turns)
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert found[conv].n_turns == len(turns) and found[conv].loss_chars == len(learnt)
        assert found[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_toxicity_learns_words(spark):
    rows = [(i, " ".join(WORDS[(i * k) % 14] for k in range(1, 9)) + (" grumbleword" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    told = spark.createDataFrame([*rows, (900, None, None), (901, "", 7)], "doc_id long, text string, toxic int")
    model = toxicity.fit(told, told.where("doc_id < 200").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(told, model).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, _, t in rows) and 0 <= scores[900] <= 1 and len(scores) == 302
    assert toxicity.fit(told, told.limit(0).select("doc_id", "toxic")).weights.any() == False


def test_vector_searches(spark):
    rows = [(i, [((i * 7 + k * 13) % 31) / 31 - 0.4 for k in range(6)]) for i in range(400)]
    odd = [(400, None), (500, []), (600, [None] * 6), (700, [float("nan")] * 6), (800, [0.0] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    exact = [tuple(r) for r in inner_product.highest(table).collect()]
    whole = {r.vec_id: [int(x * 1024 // 1) for x in r.embedding] for r in table.where("vec_id < 400 or vec_id = 800").collect()}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(exact) == sorted(want)
    near = neighbours.nearest(table).collect()
    assert {r.query_id for r in near} == set(range(0, 400, 50)) and all(r.score > 0.99 for r in near if r["rank"] == 1)
    assert neighbours.nearest(table.limit(0)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [((i * 7 + k * 13) % 31) / 31 - 0.4 for k in range(6)]) for i in range(200)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    repeated = spark.createDataFrame([r for r in rows for _ in range(15 if r[0] % 3 == 1 else 1)], once.schema)
    assert sorted(inner_product.highest(repeated).collect()) == sorted(inner_product.highest(once).collect())
    found = neighbours.nearest(repeated).groupBy("query_id").agg({"vec_id": "count"}).collect()
    assert sorted(tuple(r) for r in found) == [(q, 5) for q in range(0, 200, 50)]
