"""Pair encoding against the tokenizers library, whitening against a dense solution, and spelling variants against a search
of all pairs. All texts and vectors here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cropledger.llm.pair_encoding import decode_texts, encode_texts, summarize_encoding
from cropledger.llm.spelling import spelling_variants
from cropledger.llm.whitening import Spectrum, summarize_whitening

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, ids string, n bigint, word string, form string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the folder TOKENIZER_DIR")
def test_encoding_equals_the_library(spark):
    rng = random.Random(4)
    signs = "abcdefghijklmnopqrstuvwxyzAEIS   \n\t'’\"-.,;0129²½éÉïßİΣς漢字😀́ \u0085\x1c"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 200))) for _ in range(300)]
    texts += ["", None, " \n ", "It'S <|endoftext|>THE<|startoftext|> end <|end", "a" * 5_000, "".join(rng.choices("etaoinsh", k=100_000)), texts[0], texts[0]]
    library = Tokenizer.from_file(FILE)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = {r.doc_id: r for r in decode_texts(encode_texts(docs_of(spark, texts), FILE), FILE).collect()}
    assert [got[i].ids for i in range(len(texts))] == want
    assert [got[i].decoded for i in range(len(texts))] == [library.decode(ids, skip_special_tokens=False) for ids in want]
    assert {r.doc_id: r.n_tokens for r in summarize_encoding(docs_of(spark, texts), FILE).collect()} == dict(enumerate(map(len, want)))


def test_spectrum_of_blocks_equals_the_whole():
    rng = np.random.default_rng(2)
    rows = rng.integers(-90, 90, (200, 12))
    rows[:, 3], rows[:, 5] = rows[:, 4], 8
    whole = Spectrum(12)
    for start in (0, 1, 2, 40):
        whole.add(rows[start : {0: 1, 1: 2, 2: 40, 40: 200}[start]])
    centred = rows - rows.mean(axis=0)
    assert np.allclose((whole.vectors * whole.values) @ whole.vectors.T, centred.T @ centred, atol=1e-7)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-12)


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6]
    rows = [*enumerate([*vectors, *vectors[:40], *odd]), (None, vectors[5])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<float>, x int").repartition(5)
    got = {(r.vec_id, r.component): r for r in summarize_whitening(frame).collect()}

    units = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64)
    fitted = np.unique(units, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert {i for i, _ in got} == {*range(340), None}
    for component in range(1, 5):
        want = (units - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        have = np.array([got[i, component].whitened for i in range(300)])
        assert np.allclose(have * np.sign(have[0] * want[0]), want, atol=1e-9)
        assert got[1, component].explained == pytest.approx(values[-component] / values.sum())
    assert [got[i, 1].deviation for i in range(300)] == ((n * units - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in got.values()} == {n} and all(r.identity_error < 1e-9 for r in got.values())
    assert got[300, 2].whitened == got[None, 2].whitened - got[None, 2].whitened + got[0, 2].whitened


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert summarize_whitening(spark.createDataFrame([], schema)).count() == 0
    equal = summarize_whitening(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in equal) == [(i, c, 1, 0, None, 0.0) for i in (1, 2) for c in (1, 2)]
    with pytest.raises(ValueError):
        summarize_whitening(spark.createDataFrame([(1, [0.5]), (2, [0.5, 1.0])], schema))


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_a_search_of_all_pairs(spark):
    rng = random.Random(9)
    stems = ["harvest", "aabbcc", "éàüñôß", "stocks", "tonnes", "balance×", "Aabbccc"]

    def altered(word: str) -> str:
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "é", word[at] * 2]) + word[at + 1 :]
        return word

    forms = [altered(rng.choice(stems)) for _ in range(150)] + stems
    texts = [" ".join(rng.choices(forms, weights=[1 / (i % 40 + 1) ** 2 for i in range(len(forms))], k=150)) + " 漢字harvest,HARVEST" for _ in range(60)]
    texts += ["", None, "short words only", "x" * 50_000, texts[3], texts[3]]

    counts: Counter[str] = Counter()
    for doc_id, text in enumerate(texts):
        run = ""
        for sign in (text or "") + " ":
            if sign.isascii() and sign.isalpha() or "À" <= sign <= "ÿ":
                run += sign.lower() if sign.isascii() else sign
            elif run:
                noise = zlib.crc32(f"{doc_id}:{run}".encode())
                at = noise % len(run)
                counts[run if noise % 199 else run[:at] + run[at + 1 :]] += 1
                run = ""
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    want, form = {}, {}
    for word, n in words.items():
        near = sorted((-words[o], o) for o in words if one_apart(word, o))
        form[word] = near[0][1] if near and -near[0][0] >= 5 * n else None
        want[word] = (n, len(near), words.get(form[word]))
    assert sum(f is not None for f in form.values()) > 20
    got = {r.word: r for r in spelling_variants(docs_of(spark, texts)).collect()}
    assert {w: (r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert (got[word].form, got[word].root) == (form[word], root)


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants(docs_of(spark, [])).count() == 0
