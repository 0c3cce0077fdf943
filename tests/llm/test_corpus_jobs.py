"""The corpus jobs against brute force on small tables that the tests make up.

The texts are random words; odd rows (null, empty, repeated, without an id) are always in.
"""

import collections
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from sparklocale.llm import language_id, line_dedup, lm_scoring, mixing, near_dedup, packing, quality_rules, substring_dedup, toxicity, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, digest string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n, letters="abcde"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [words(rng, rng.choice([3, 60, 80, 200])) for _ in range(60)]
    passage = words(rng, 60)
    texts += [f"{words(rng, 70)}\n{passage}\n{words(rng, 70)}" for _ in range(8)]
    for base in texts[3:9]:
        parts = base.split(" ")
        parts[len(parts) // 2] = "changed"
        texts += [base, " ".join(parts)]
    texts += ["", None, " \n\t ", "x", "tab\tand  blanks\n\n", "é" * 70, words(rng, 4_000)]
    out = [(i, t, "xx", f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[4], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    got = quality_rules.judge(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is None:
            continue
        own = WORD.findall(texts[r["doc_id"]])
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        counts = collections.Counter(runs)
        covered = {i + j for i, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), len(covered))
        assert r["base_failed"] == (len(own) < 50 or 100 * len(covered) > 50 * len(own))
    assert quality_rules.keep_good(docs).columns == docs.columns


@pytest.mark.parametrize("flagged", [5, 8, 12, 20, 40])
def test_clean_documents_stay_beside_many_flagged_ones(spark, flagged):
    rules = list(quality_rules.votes())
    vote = lambda n, **given: {r: given.get(r, 0) for r in rules} | {"n": int(n * 100)}
    part = flagged / 4
    patterns = [
        vote(100 - flagged, function_words=1),
        vote(2 * part, symbols=-1, function_words=1),
        vote(part, capitals=-1, repetition=-1, function_words=1),
        vote(part, capitals=-1, symbols=-1),
    ]
    table = spark.createDataFrame(patterns)
    model = quality_rules.fit(table.withColumn("_", F.explode(F.sequence(F.lit(1), "n"))), rules)
    clean, _, *agreed = [r["q"] for r in table.coalesce(1).select(model.posterior().alias("q")).collect()]
    assert clean >= 0.5 and max(agreed) < 0.5


def test_clean_documents_of_unlisted_languages_stay(spark):
    rng = random.Random(8)
    english = [f"the {words(rng, 3)} of {words(rng, 3)}" for _ in range(2_000)]
    texts = [" ".join(rng.sample(english, 12)) for _ in range(80)]
    texts += [words(rng, 90, letters) for letters in ("абвгдежзик", "ابتثجحخدذر") for _ in range(5)]
    texts += [" ".join(f"#{w}" for w in words(rng, 90, "xyzvw").split()) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality_rules.judge(docs).where("kept").collect()}
    assert kept == set(range(90))


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    expected = collections.Counter(tuple([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows)
    pieces = packing.token_pieces(docs.withColumn("doc_id", F.monotonically_increasing_id()), file, keep_ids=True).toPandas()
    whole = pieces.sort_values("piece").groupby("doc_id")["ids"].agg(lambda parts: tuple(i for p in parts for i in p))
    assert collections.Counter(tuple(map(int, w)) for w in whole) == expected
    packed = packing.pack_documents(docs, file).toPandas().sort_values(["sequence_id", "offset"])
    assert packed["length"].sum() == sum(len(k) * n for k, n in expected.items())
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert sorted(i for part in packed["ids"] for i in part) == sorted(i for k, n in expected.items() for i in k * n)
    assert all(zlib.crc32(ids.astype("<u4").tobytes()) == crc for ids, crc in zip(packed["ids"], packed["ids_crc32"]))


def test_ids_of_odd_white_space_and_added_tokens():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, ids_of = Tokenizer.from_file(file), packing.PieceIds(file)
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = ["a\tb\tc\n\n", "a\u00a0b\n\nc", "a\u00a0b c\n", " a\tb", "a\x85b  c", "a\x1cb\n\nc", "a\nb c", *(f"one {t} two{t}" for t in added)]
    for text in texts:
        assert [*memoryview(ids_of.of(text)).cast("I")] == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_local_search_empties_bins():
    lengths = [6, 6, 4, 4, 5, 5]
    bins = packing.local_search([[0], [1], [2, 4], [3, 5]], lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(6))
    assert len(bins) == 3


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(2, f"a\n{line.upper()}\nb"), (1, f"{line}\n{line}"), (3, "short line\nshort line"), (None, line), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: f"{line}\n", 2: "a\nb", 3: "short line\nshort line", None: "", 4: None}


def test_repeated_passages_inside_and_across_lines(spark):
    rng = random.Random(4)
    passage, signs = words(rng, 120, "abcdefghij"), "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(300))
    wrapped = re.sub(r"((?:\S+ ){5})", r"\1\n", passage)
    own = [words(rng, 40, "klmnopq") for _ in range(6)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", f"{own[4]}\n{wrapped}\n{own[5]}", f"天{signs}地", f"人{signs}山"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert (got[0], got[3]) == (texts[0], texts[3])
    for i, a, b in ((1, own[2], own[3]), (2, own[4], own[5])):
        assert got[i].startswith(a) and got[i].endswith(b)
        assert len(got[i].split()) < 80 + 40
    assert len(got[4]) < 60 and got[4][0] + got[4][-1] == "人山"


def test_mixing_meets_targets(docs, rows):
    got = mixing.copies(docs, group=10).toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 3).all()
    assert abs(got.drop_duplicates("source")["target"].sum() - got["size"].sum()) < 1e-6 * got["size"].sum()
    again = mixing.copies(docs.repartition(7), group=10).toPandas()
    key = ["doc_id", "size", "copies"]
    assert got[key].sort_values(key).to_numpy(na_value=-1).tolist() == again[key].sort_values(key).to_numpy(na_value=-1).tolist()
    assert mixing.mix(docs, group=10).count() == got["copies"].sum()


def test_near_duplicates_against_all_pairs(docs, rows):
    def shingles(text):
        own = (text or "").encode().lower().split()
        return {tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set()

    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:  # links spread until nothing changes
        before = dict(group)
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = near_dedup.near_duplicates(docs, shingle_words=4).where("doc_id IS NOT NULL").collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got)


def test_substrings_against_brute_force(docs, rows):
    first, expected = {}, {}
    for i, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        data = text.encode()
        gone = [False] * len(data)
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = [True] * 50
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    got = substring_dedup.drop_repeated_substrings(docs, block_bytes=5_000).where("doc_id IS NOT NULL").collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == expected
    assert all(r["n_removed"] == sum(s["length"] for s in r["spans"]) for r in got)


def test_likelihoods(docs, rows):
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    got = lm_scoring.score_texts(docs, learn, block_bytes=8_000).collect()
    tokens = collections.Counter()
    for i, text, *_ in rows:
        if i is not None and zlib.crc32(str(i).encode()) % 7 != 2:
            tokens.update([*(text or "").encode().lower().split(), None])
    assert {r["train_tokens"] for r in got} == {sum(tokens.values())}
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        own = [*(texts[r["doc_id"]] or "").encode().lower().split(), None]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(t in tokens for t in own))
        assert r["score"] < 0 and r["base_score"] < 0


def test_languages_and_toxic_words(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 40, "abcdef" if i % 2 else "uvwxyz"), "aa" if i % 2 else "uu") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 .", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.predict(docs, language_id.fit(docs.where("doc_id < 100"))).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"
    # "nastyword" stands for an insult; the test makes these texts up.
    labelled = spark.createDataFrame([(i, f"{t} nastyword {t}" if i % 3 == 0 else t, int(i % 3 == 0)) for i, t, _ in rows], "doc_id long, text string, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.score_documents(labelled, toxicity.fit(labelled.where("doc_id < 150"))).collect()}
    assert all((scored[i]["score"] >= 0.7) == (i % 3 == 0) for i, _, _ in rows)
    assert [s["length"] for s in scored[0]["spans"]] == [len("nastyword")]


def test_toxic_spans_count_words_of_the_text_as_written():
    """Lower-casing may cut a word in two, which must not move the span."""
    chain = toxicity.ToxicChain({"nastyword": 20.0}, step=toxicity.np.array([[0.0, -1.0], [-1.0, 0.0]]))
    text = "İzmir İstanbul nastyword end of it"
    emissions = toxicity.np.array([chain.emission(w.lower()) for w in toxicity._LETTERS.findall(text)])
    assert [(text[s : s + n]) for s, n, _ in chain.tag(text, emissions)[1]] == ["nastyword"]


def test_nearest_vectors_with_ties(spark):
    rng = random.Random(1)
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(40)] for i in range(300)}
    rows = [*vectors.items(), (400, None), (401, [None] * 40), (402, [float("nan")] * 40)]
    table = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.top_k(table, F.col("vec_id") % 50 == 0, 7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(int(64 * x) * int(64 * y) for x, y in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:7])]
    assert [tuple(r) for r in got] == expected


def test_empty_tables(empty):
    everything = F.lit(True)
    assert quality_rules.judge(empty).count() == 0
    assert quality_rules.keep_good(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert mixing.copies(empty).count() == 0
    assert substring_dedup.drop_repeated_substrings(empty).count() == 0
    assert lm_scoring.score_texts(empty, everything).count() == 0
    assert language_id.predict(empty, language_id.fit(empty)).count() == 0
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack_documents(empty, file).count() == 0


def test_columns_of_any_name_survive(spark):
    """Jobs that return whole documents leave columns alone that are named like their own."""
    rng = random.Random(9)
    names = ["_id", "_key", "_cuts", "_copies", "__id", "node", "_DOC_ID"]
    texts = ["the and of to " * 3 + words(rng, 80) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "s", *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)], f"doc_id long, text string, source string, {', '.join(f'`{n}` string' for n in names)}")
    for job in (quality_rules.keep_good, near_dedup.keep_one_each, line_dedup.drop_repeated_lines, mixing.mix):
        got = job(docs)
        assert got.columns == docs.columns
        rows = {tuple(r) for r in got.collect()}
        assert rows and rows <= {tuple(r) for r in docs.collect()}, job
