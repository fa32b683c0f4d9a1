"""Operators on documents, against plain Python on small rows made up for the tests."""

import collections
import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from corpusprep.functions.stopwords import default_stopwords
from corpusprep.llm.contamination import Passages, benchmark_passages, without_benchmark_passages
from corpusprep.llm.divergence import judge_documents
from corpusprep.llm.line_quality import LineField, good_documents, score_documents, train_line_field
from corpusprep.llm.mixing import mix_sources, poisson_steps
from corpusprep.llm.ngram_join import ngram_components, one_of_each_group
from corpusprep.llm.recurrent_lm import N_CLASSES, GatedNetwork, _distinct, build_vocabulary, count_words, score_likelihood
from corpusprep.llm.sharding import shard_documents
from corpusprep.llm.textarrays import ALPHANUMERIC, Texts, chunks

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def sentence(seed, n):
    words = np.random.default_rng(seed).integers(0, 400, n)
    return " ".join(f"w{k}" for k in words)


BASE = sentence(1, 120)
ROWS = [
    (1, BASE, "en", "a", "x"),
    (2, BASE, "en", "a", "x"),
    (2, BASE, "en", "a", "x"),
    (3, BASE + " tail", "en", "b", None),
    (4, BASE.replace(" ", "\t").upper(), "EN", None, "x"),
    (5, None, None, "a", "x"),
    (6, "", "en", "b", "x"),
    (7, " \n\t", "en", "b", "x"),
    (8, "one two", "en", "b", "x"),
    (9, "ONE two", "en", "c", "x"),
    (None, sentence(2, 60), "de", "a", "x"),
    (11, sentence(3, 30_000), "de", "a", "x"),
    (12, "Ünï¢ode\x00 çà " + sentence(4, 50), "fr", "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_match_brute_force(docs):
    sets = []
    for row in ROWS:
        w = words_of(row[1])
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(ROWS)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            if x and 100 * len(x & y) >= 90 * len(x | y):
                old, new = label[a], label[b]
                label = [new if v == old else v for v in label]
    want = [(r[0], len(s), min((q[0] for q, m in zip(ROWS, label) if m == label[k] and q[0] is not None), default=None))
            for k, (r, s) in enumerate(zip(ROWS, sets))]
    got = [tuple(r) for r in ngram_components(docs).select("doc_id", "n_shingles", "component_id").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_chains_of_near_copies_are_one_group(spark):
    """Each text changes one more word, so the ends of the chain are far apart."""
    words, rows = sentence(5, 200).split(), []
    for k in range(40):
        words[5 * k] = f"new{k}"
        rows.append((k, " ".join(words)))
    got = ngram_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in got} == {0}


def test_one_of_each_group(docs):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 5, 6, 7, 8, 11, 12]


def test_rows_without_an_id_among_copies(spark):
    """The group has the smallest id there is, whether the row without one is an exact or a near copy."""
    alone = sentence(6, 80)
    rows = [(None, BASE), (1, BASE), (4, BASE), (2, BASE + " tail"), (None, alone), (8, alone), (9, alone)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r["doc_id"], r["component_id"]) for r in ngram_components(docs).collect()]
    assert sorted(got, key=repr) == sorted([(k, 1 if k in (1, 2, 4) else 8) for k in (1, 2, 4, 8, 9)] + [(None, 1), (None, 8)], key=repr)
    assert sorted(r["doc_id"] for r in one_of_each_group(docs).collect()) == [1, 8]


def test_pipeline_drops_copies_with_a_few_changed_words(spark):
    """Two of 104 words differ: 82 % of the five-word shingles agree, but only 89 % of the three-word ones."""
    words = [f"w{k}" for k in range(104)]
    changed = ["new" + w if k in (30, 60) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id bigint, text string")
    assert ngram_components(docs).select("component_id").distinct().count() == 2
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


def test_passages_match_brute_force(spark, docs):
    base = BASE.split()
    items = [(1, " ".join(base[10:30])), (2, "ONE, two!"), (3, None), (4, "--"), (5, sentence(3, 30_000)[-200:]), (1, " ".join(base[10:30]))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for row in ROWS:
        w, hit, found, longest = split(row[1]), set(), set(), 0
        for item, text in items:
            i = split(text)
            windows = {tuple(i[k : k + 10]) for k in range(max(1, len(i) - 9))} if i else set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if tuple(w[k : k + n]) in windows:
                        hit.update(range(k, k + n))
                        found.add(str(item))
                        for start in (j for j in range(len(i) - n + 1) if i[j : j + n] == w[k : k + n]):
                            same = n
                            while k + same < len(w) and start + same < len(i) and w[k + same] == i[start + same]:
                                same += 1
                            longest = max(longest, same)
        want.append((row[0], len(w), len(hit), sorted(found), longest))
    got = [(r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"], r["longest_match"])
           for r in benchmark_passages(docs, bench).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    clean = without_benchmark_passages(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(map(repr, (r["doc_id"] for r in clean.collect()))) == sorted(repr(w[0]) for w in want if not w[2])


def test_longest_matches_of_texts_with_few_words():
    """Three different words make many matches of many lengths, some of which end where a text does."""
    rng = np.random.default_rng(3)
    items, docs = ([" ".join(rng.choice(list("abc"), rng.integers(1, 90))) for _ in range(n)] for n in (30, 40))
    passages, texts = Passages(list(map(str, range(30))), items), Texts(pa.array(docs), ALPHANUMERIC, fold=True)
    at = np.arange(len(texts.hashes))
    inside = lambda part: any(f" {part} " in f" {item} " for item in items)
    want = []
    for words in map(str.split, docs):
        want += [max((n for n in range(1, len(words) - k + 1) if inside(" ".join(words[k : k + n]))), default=0) for k in range(len(words))]
    assert passages.longest(texts, at).tolist() == want


def test_long_copied_item_is_found_whole(spark):
    text = sentence(9, 40_000)
    bench = spark.createDataFrame([("long", text), ("again", text)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "before " + text + " after")], "doc_id bigint, text string")
    row = benchmark_passages(docs, bench).first()
    assert (row["longest_match"], row["items"]) == (40_000, ["again", "long"])


def test_benchmark_in_several_blocks(spark, docs, monkeypatch):
    from corpusprep.llm import contamination

    items = spark.createDataFrame([(k, " ".join(BASE.split()[k : k + 15])) for k in range(20)], "item_id bigint, text string")
    whole = sorted(map(repr, benchmark_passages(docs, items).drop("longest_match").collect()))
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 300)
    assert sorted(map(repr, benchmark_passages(docs, items).drop("longest_match").collect())) == whole


def test_rule_counts_match_brute_force(docs):
    got = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for doc_id, text, *_ in ROWS:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (row["base_failed"] and row["kept"])


def test_small_languages_are_judged_by_their_own_words(spark):
    """Under 1 % of the documents are German; one language has a single text, and one German text is made-up noise."""
    def prose(language, seed, n):
        rng = np.random.default_rng(seed)
        common = sorted(w for w in default_stopwords()[language] if w.isascii() and w.isalpha())[:12]
        return " ".join(rng.choice(common) if k % 2 else "".join(rng.choice(list("abdeilmnorstu"), 6)) for k in range(n))

    rows = [(k, prose("english", k, 60), "en") for k in range(3000)] + [(k, prose("german", k, 120), "de") for k in range(3000, 3025)]
    rows += [(4000, prose("finnish", 1, 120), "fi"), (4001, prose("finnish", 2, 120), None), (4002, " ".join(f"zq{k}x" for k in range(120)), "de")]
    got = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert len(got) == len(rows)
    assert [k for k, r in got.items() if not r["kept"]] == [4002]
    assert all(got[k]["word_distance"] is None for k in (4000, 4001)) and got[3000]["word_distance"] < 0.45


def test_slices_have_bounded_bytes_and_rows():
    batch = pa.record_batch({"text": ["abc"] * 10 + ["x" * 50, None, ""]})
    parts = list(chunks(batch, "text", 12, rows=3))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert [len(p) for p in parts] == [3, 3, 3, 1, 1, 2]


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    features, lengths = rng.normal(size=(9, 3)), np.array([1, 5, 3])
    field = LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    got = field.marginals(features, lengths)[0][:, 1]
    start = 0
    for n in lengths:
        scores = features[start : start + n] @ field.weights
        total, good = 0.0, np.zeros(n)
        for code in range(2**n):
            labels = [code >> k & 1 for k in range(n)]
            p = math.exp(sum(s for s, y in zip(scores, labels) if y) + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:])))
            total += p
            good += p * np.array(labels)
        assert np.allclose(got[start : start + n], good / total)
        start += n


def test_line_quality_on_held_out_rows(spark):
    noise = lambda k: " ".join(f"{w}%%%" for w in sentence(k, 40).split())
    rows = [(k, "\n".join([sentence(0, 8)] + [noise(k + j) if k % 3 == 0 else sentence(k + j, 40) for j in range(4)])) for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(100)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    field = train_line_field(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_documents(docs, field).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(100, 150))
    assert good_documents(docs, field).count() == 100


def test_line_quality_learns_from_part_of_very_long_texts(spark):
    rows = [(k, "\n".join(["plain words in a line", "%% $$ 11 %%"][k % 2] for _ in range(2000))) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(16)], "doc_id bigint, quality int")
    field = train_line_field(docs, labels, max_lines=5)
    assert [r["doc_id"] for r in good_documents(docs, field).orderBy("doc_id").collect()] == list(range(0, 20, 2))


def test_known_words_are_whole_levels_of_frequency(spark, monkeypatch):
    from corpusprep.llm import recurrent_lm

    monkeypatch.setattr(recurrent_lm, "KNOWN_WORDS", 50)
    text = " ".join(f"w{k}" for k in range(200) for _ in range(1 + (200 - k) // 4))
    words = build_vocabulary(count_words(spark.createDataFrame([(text,)], "text string")))
    assert 45 <= len(words.hashes) <= 50 and words.words == 201 and words.tokens == len(text.split()) + 1
    assert words.counts.min() > 1 + (200 - 56) // 4


def peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_likelihood_takes_little_memory_on_many_texts():
    batch = pa.RecordBatch.from_pydict({"text": [sentence(k, 5000) for k in range(300)]})
    assert batch.nbytes > 7e6 and peak_mb(lambda: _distinct(batch)) < 200
    classes, lengths = np.random.default_rng(1).integers(0, N_CLASSES, 20 * 10_000), np.full(10_000, 20)
    for step in (0.0, 0.01):
        assert peak_mb(lambda step=step: GatedNetwork().run(classes, lengths, step)) < 120


def test_network_is_the_same_however_many_texts_go_side_by_side(monkeypatch):
    from corpusprep.llm import recurrent_lm

    lengths = np.array([3, 40, 1, 17, 16, 33, 2])
    classes = np.random.default_rng(2).integers(0, N_CLASSES, lengths.sum())
    whole, parts = GatedNetwork(), GatedNetwork()
    want = whole.run(classes, lengths, 0.01)
    monkeypatch.setattr(recurrent_lm, "SIDE_BY_SIDE", 2)
    assert parts.run(classes, lengths, 0.01) == pytest.approx(want, rel=1e-4)
    assert parts.values == pytest.approx(whole.values, abs=1e-3)


def test_likelihood(docs):
    got = score_likelihood(docs, docs.where("doc_id <= 9")).collect()
    counts = collections.Counter(w for r in ROWS if r[0] and r[0] <= 9 for w in [*words_of(r[1]), None])
    n, v = sum(counts.values()), len(counts)
    texts = {r[0]: [*words_of(r[1]), None] for r in ROWS}
    assert len(got) == len(ROWS)
    for r in got:
        tokens = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens), rel_tol=1e-9)
        assert r["score"] < 0


def test_frequent_words_have_classes_of_their_own(spark):
    text = " ".join(f"w{k}" for k in range(200) for _ in range(300 - k))
    words = build_vocabulary(count_words(spark.createDataFrame([(text,)], "text string")))
    top = words.classes[np.argsort(-words.counts)][:39]
    assert len(set(top)) == 39 and not set(top) & set(words.classes[np.argsort(-words.counts)][39:])


def test_shards(docs):
    rows = shard_documents(docs, 4).collect()
    assert len(rows) == len(ROWS)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_shards_split_a_group_that_fills_more_than_one(spark):
    rows = [(k, "same text" if k % 2 else f"text {k:06d}") for k in range(4000)]
    sizes = collections.Counter()
    for r in shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect():
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_mix_meets_weights(spark):
    rows = [(k, "x" * 50, "big" if k % 10 else "small") for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.5, "none": 1.0})
    n = dict(mixed.groupBy("source").count().collect())
    assert abs(n["big"] - 10_000) < 500 and abs(n["small"] - 10_000) < 500
    assert math.isclose(poisson_steps(3.0)[2], math.exp(-3) * (1 + 3 + 4.5))


def test_mix_keeps_documents_of_other_sources(spark):
    rows = [(k, "x" * 50, ("src1", "unlisted", None)[k % 3]) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for mixed in (mix_sources(docs, {"src1": 1.0}), corpus_pipeline.mix(spark, docs, "")):
        got = sorted(r["doc_id"] for r in mixed.where("source is null or source = 'unlisted'").collect())
        assert got == [k for k in range(300) if k % 3]
    assert mix_sources(docs, {}).count() == 300
    assert mix_sources(docs, {"src1": 1.0, "unlisted": 0.0}).where("source = 'unlisted'").count() == 0


def test_mix_repeats_a_small_source_up_to_its_share(spark):
    rows = [(k, "x" * 50, "big" if k % 100 else "small") for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.5})
    times = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert len(times) == 200 and abs(np.mean(times) - 50) < 2.5
    assert 25 < np.var(times) < 75  # the variance of a Poisson distribution is its mean


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for result in (ngram_components(docs), one_of_each_group(docs), benchmark_passages(docs, bench), without_benchmark_passages(docs, bench),
                   judge_documents(docs), score_documents(docs, train_line_field(docs, labels)), score_likelihood(docs, docs),
                   shard_documents(docs), mix_sources(docs, {"a": 1.0})):
        assert result.count() == 0


def test_large_family_of_near_copies(spark):
    """2,000 different copies of one text, most of which differ too much from each other to be linked directly."""
    rng = np.random.default_rng(8)
    base = [f"w{k}" for k in range(150)]
    texts = {}
    while len(texts) < 2000:
        words = list(base)
        for k in rng.integers(0, len(words), int(rng.integers(1, 7))):
            words[k] = f"n{rng.integers(0, 300)}"
        texts[" ".join(words)] = None
    for n, percent in ((3, 90), (5, 80)):
        sets = [{tuple(w[k : k + n]) for k in range(len(w) - n + 1)} for w in map(str.split, texts)]
        columns = {g: k for k, g in enumerate(set().union(*sets))}
        incidence = np.zeros((len(sets), len(columns)), np.float32)
        for k, s in enumerate(sets):
            incidence[k, [columns[g] for g in s]] = 1
        both, sizes = incidence @ incidence.T, incidence.sum(1)
        links = 100 * both >= percent * (sizes[:, None] + sizes - both)
        label = np.arange(len(sets))
        while ((new := np.where(links, label, len(sets)).min(1)) != label).any():
            label = new
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7)
        found = {r["doc_id"]: r["component_id"] for r in ngram_components(docs, n=n, percent=percent).collect()}
        assert found == dict(enumerate(label.tolist()))
