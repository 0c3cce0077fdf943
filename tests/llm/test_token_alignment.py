"""Aligned tokens against a plain alignment of whole texts by the tokenizers themselves.

All texts are made up for the test.
"""

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from sparklocale.llm import token_alignment
from sparklocale.llm.token_alignment import Fragment, align, byte_ranges, fragment

A_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokens():
    """Both tokenizers' ids with the bytes they span; None if one doesn't spell the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    shown = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]
    byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}

    def spans(pairs):
        end, out = 0, []
        for i, part in pairs:
            out.append((i, end, end + len(part)))
            end += len(part)
        return out, b"".join(part for _, part in pairs)

    def both(text):
        whole = f" {text}"
        coded = a.encode(whole, add_special_tokens=False)
        own_a, bytes_a = spans([(i, bytes(byte_of[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)])
        piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        own_b, bytes_b = spans([(i, piece(i)) for i in b.encode(text)])
        return (own_a, own_b) if text and bytes_a == bytes_b == whole.encode() else ([], [])

    return both


def expected(rows, tokens):
    """Rows as ``align`` returns them, by comparing all tokens with all tokens."""
    every, links = [tokens(t or "") for _, t in rows], []
    for a, b in every:
        links.append([(i, j) for i, s, e in a for j, low, high in b if s < high and low < e])
    counts = collections.Counter(pair for own in links for pair in set(own))
    most = collections.defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    out = []
    for (doc_id, _), (a, b), own in zip(rows, every, links):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in kind if low < e <= high) for kind in (a, b)) for low, high in zip([0, *cuts], cuts)
        ]
        best = sum(counts[pair] == most[pair[0]] for pair in own)
        out.append((doc_id, len(a), len(b), len(groups), len(own), ";".join(groups), best, sum(counts[p] for p in own)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    parts = ["the", "un", "fold", "ing", "Straße", "日本", "😀", "é", "'s", "12", "<s>", "<0x0A>", "<|endoftext|>", "á", " ", "\n", "\t", " ", " ", " ", " ", "  ", ".", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)]
    texts += ["", None, " ", " x", "x ", "▁marked", "a b\n c", "word" * 50, "0" * 300]
    out = [(i, t) for i, t in enumerate(texts)]
    return out + [out[4], (None, "no id"), (None, None)]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


@pytest.mark.parametrize("range_chars", [65_536, 40, 7])
def test_matches_plain_alignment(spark, rows, tokens, range_chars):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, n_a int, document string").repartition(3)
    got = align(docs, A_FILE, B_FILE, range_chars=range_chars).collect()
    assert ordered(map(tuple, got)) == ordered(expected(rows, tokens))


def test_digest_and_blocks_of_few_links(spark, rows, tokens, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = align(docs, A_FILE, B_FILE, as_digest=True).collect()
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    assert ordered(map(tuple, got)) == ordered((*r[:5], digest(r[5]), *r[6:]) for r in expected(rows, tokens))


def test_fragments_join_in_any_order(tokens):
    rng = random.Random(1)
    spans = tokens("unfolding Straße's 日本 foldings 😀 and more ofthesame wordswithoutblanks 123456")
    size = spans[0][-1][2]
    a, b = (np.array([e << token_alignment.ID_BITS | i for i, _, e in kind]) for kind in spans)
    plain = lambda f: [x.tolist() if isinstance(x, np.ndarray) else x for x in f]
    for _ in range(200):
        edges = [-1, *sorted(rng.sample(range(size), rng.randint(1, 12))), size]
        within = lambda kind, low, high: kind[(low < token_alignment.ends(kind)) & (token_alignment.ends(kind) <= high)]
        parts = [fragment(within(a, *edge), within(b, *edge)) for edge in zip(edges, edges[1:])]
        straight = sum(parts, Fragment())
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert plain(parts[0]) == plain(straight) == plain(fragment(a, b))


def test_ranges_cover_every_byte_once():
    text = "été wörd  three\nfour 日本語 " * 30 + "x" * 500 + " end of it"
    ranges = list(byte_ranges(text, 37))
    whole = f" {text}".encode()
    assert ranges[0][2] == 0 and ranges[-1][3] == len(whole) and all(x[3] == y[2] for x, y in zip(ranges, ranges[1:]))
    for words, first, low, high in ranges:
        assert first <= low < high <= first + 1 + len(words.encode())
        assert whole[first : first + 1 + len(words.encode())] == f" {words}".encode()


def test_empty_table(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE).collect() == []
