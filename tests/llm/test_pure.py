"""Parts that need no Spark session, against plain versions of the same thing."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from aerograph.llm.arrowtext import flat
from aerograph.llm.bpe import Transducer, byte_letters
from aerograph.llm.lines import alike, close_outlines, groups_alike, least_hashes, line_sketches, shingle_sets
from aerograph.llm.neighbours import hilbert_keys
from aerograph.llm.prefix_tree import linked
from aerograph.llm.shingles import word_sets


def groups(links, n):
    """Smallest member of each item's group."""
    root = list(range(n))
    for a, b in links:
        ra, rb = root[a], root[b]
        root = [min(ra, rb) if r in (ra, rb) else r for r in root]
    return root


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_prefix_tree_finds_the_groups_of_all_pairs(percent):
    draw = random.Random(percent)
    for _ in range(60):
        bases = [set(draw.sample(range(150), draw.randint(0, 50))) for _ in range(5)]
        sets = [draw.choice(bases) ^ {draw.randrange(150) for _ in range(draw.randint(0, 6))} for _ in range(25)]
        found = linked([np.array(sorted(s), np.uint64) for s in sets], percent)
        links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                 if a | b and 100 * len(a & b) >= percent * len(a | b)]
        assert groups(enumerate(found), 25) == groups(links, 25)


def test_shingles_of_odd_texts():
    texts = pa.array([None, "", " \n", "A b", "a B c", "a b c", "a b c a b c", "one", "É é x y", "a\x0bb c d"])
    assert [len(s) for s in word_sets(texts, 3)] == [0, 0, 0, 1, 1, 1, 3, 1, 2, 2]
    same = word_sets(texts, 3)
    assert same[4].tolist() == same[5].tolist() != same[3].tolist()


def character_set(line):
    data = line.lower().encode() if line.isascii() else line.encode()
    return {data[i:i + 5] for i in range(max(1, len(data) - 4))}


def test_lines_are_alike_by_the_jaccard_similarity_of_their_shingles():
    assert np.bincount((shingle_sets(pa.array(["ab", "abcde", "abcdef", "aaaaaaa"])) >> np.uint64(40)).astype(int)).tolist() == [1, 1, 2, 1]
    draw = random.Random(8)
    left = ["ab", "AB", "a", "é", "x" * 50, *["".join(draw.choices("ab cd", k=draw.randint(1, 60))) for _ in range(400)]]
    right = ["ab", "ab", "abcdef", "e", "x" * 9, *[t[:draw.randint(1, 60)] + draw.choice(["", "b", "dd"]) for t in left[5:]]]
    for percent in (50, 80):
        expected = [100 * len(a & b) >= percent * len(a | b) for a, b in zip(map(character_set, left), map(character_set, right))]
        assert alike(pa.array(left), pa.array(right), percent).tolist() == expected


def test_groups_of_lines_are_those_of_all_pairs():
    draw = random.Random(4)
    bases = ["".join(draw.choices("abcdefgh ", k=40)) for _ in range(6)]
    texts = ["ab", "a", "AB", *[b[:at] + draw.choice("xyz") + b[at:] for b in bases * 12 for at in [draw.randrange(40)]]]
    sets = [character_set(t) for t in texts]
    for percent in (60, 80):
        links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= percent * len(a | b)]
        assert groups_alike(pa.array(texts), percent).tolist() == groups(links, len(texts))


def test_outlines_tell_lines_that_share_a_band_by_chance():
    draw = random.Random(6)
    word = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    left = [word(200) for _ in range(2000)]
    right = [t[:180] + word(20) if i % 2 else word(200) for i, t in enumerate(left)]
    data, bounds = flat(pa.array([t for pair in zip(left, right) for t in pair]))
    outlines = line_sketches(data, bounds[:-1], np.diff(bounds))[2]
    close = close_outlines(np.repeat(np.arange(2000), 2), outlines)[::2]
    same = alike(pa.array(left), pa.array(right), 80)
    assert same.sum() == 1000 and close[same].mean() > 0.998 and close[~same].mean() < 0.1


def test_equal_hashes_estimate_the_similarity_of_short_and_long_runs():
    draw = np.random.default_rng(3)
    for size in (20, 100, 2000):
        runs, shared = [], size * 8 // 10
        for _ in range(100):
            items = draw.integers(0, 2**32, 2 * size - shared, dtype=np.uint64).astype(np.uint32)
            runs += [items[:size], items[size - shared:]]
        least = least_hashes(np.concatenate(runs), np.full(len(runs), size), 72)
        assert abs((least[::2] == least[1::2]).mean() - shared / (2 * size - shared)) < 0.03


def test_hilbert_curve_visits_each_cell_and_moves_one_step():
    cells = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    order = cells[np.argsort(hilbert_keys(cells, 3))]
    assert sorted(hilbert_keys(cells, 3).tolist()) == list(range(512))
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_library(vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    known, model = tokenizers.Tokenizer.from_file(vocabulary), Transducer(vocabulary)
    draw = random.Random(4)
    parts = ["a", "in", "the", " ", "  ", "\n", "é", "😀", "'s", "12", "--", "\x1c", "　", "tion", "<|endoftext|>", "�"]
    texts = ["", " ", "a" * 9000, "-" * 5000, " " * 7000 + "b", *["".join(draw.choices(parts, k=40)) for _ in range(300)]]
    ids = model.encode(texts)
    assert [i.tolist() for i in ids] == [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]
    assert [model.decode(i) for i in ids] == texts


def test_streaming_in_small_pieces_changes_no_token(vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    known, model = tokenizers.Tokenizer.from_file(vocabulary), Transducer(vocabulary)
    model.piece = model.lookahead + 300
    draw = random.Random(5)
    words = ["".join(draw.choices(["an", "in", "the", "ing", "st", "er", "a"], k=600)) for _ in range(4)]
    assert [i.tolist() for i in model.encode(words)] == [known.encode(w, add_special_tokens=False).ids for w in words]


def test_broken_bytes_decode_to_replacement_characters(vocabulary):
    model = Transducer(vocabulary)
    first = int(model.encode(["😀"])[0][0])
    assert model.decode(np.array([first], "<u4")) == "�"


def plain_merge(word, merges):
    """Byte-pair merging as it is defined: always the leftmost pair of the first rule that fits."""
    parts = list(word)
    while True:
        fits = [(merges.index(pair), i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        if not fits:
            return parts
        _, i = min(fits)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_streaming_ends_and_changes_no_token_with_any_merge_list(tmp_path):
    draw = random.Random(6)
    chain = [("a", "b"), ("ab", "c"), ("abc", "d"), ("abcd", "e")]
    for number in range(60):
        merges, tokens = list(chain) if not number else [], list("abcde")
        while number and len(merges) < 12:
            pair = (draw.choice(tokens), draw.choice(tokens))
            if pair[0] + pair[1] not in tokens:
                merges.append(pair)
                tokens.append(pair[0] + pair[1])
        vocabulary = [*byte_letters(), *(a + b for a, b in merges)]
        path = tmp_path / f"{number}.json"
        path.write_text(json.dumps({"added_tokens": [{"content": "<end>", "id": len(vocabulary)}], "model": {
            "vocab": {t: i for i, t in enumerate(vocabulary)}, "merges": [f"{a} {b}" for a, b in merges]}}))
        model = Transducer(str(path))
        for word in ["abcdeabcde" * 4, *("".join(draw.choices("abcde", k=6 * model.piece)) for _ in range(4))]:
            assert [model.bytes_of[t].decode() for t in model.stream(word.encode())] == plain_merge(word, merges)
