"""Dedup, quality, language and packing operators against brute force on small odd tables."""

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from personae.llm import language_id, line_dedup, near_dedup, packing, quality_rules
from personae.llm.text import tokenizer_path

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept string, keep string, position string, host string, length string")
SPACE = "[\x20\x09-\x0D]"


def frame(spark, rows):
    """Documents with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, lang, source, 1, "a", "b", "c", "d", "e") for i, t, lang, source in rows], SCHEMA)


def words(rng, n):
    return " ".join(rng.choice(["ba", "na", "ko", "Lé", "tu", "mi", "so", "re"]) + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up documents: copies, near copies, shared lines, empty, null and very long texts, a repeated row."""
    rng = random.Random(11)
    shared = [words(rng, 8) for _ in range(6)]
    rows = []
    for i in range(60):
        lines = [words(rng, rng.randrange(1, 30)) for _ in range(rng.randrange(1, 5))]
        lines += rng.sample(shared, rng.randrange(3)) * rng.choice([1, 1, 2])
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), rng.choice(["aa", "bb", None]), rng.choice(["s0", "s0", "s1", None])))
    base = words(rng, 120).split()
    for i in range(100, 140):
        own = list(base)
        for _ in range(rng.randrange(6)):
            own[rng.randrange(len(own))] = f"edit{rng.randrange(999)}"
        rows.append((i, " ".join(own), "aa", "s0"))
    rows += [(200 + i, text, "aa", "s2") for i, text in enumerate(
        [None, "", " \t\n ", "one", "one two", "ONE\ttwo", "a\n\n\n", shared[0].upper() + "  ", f"\x0b{shared[0]}\r",
         words(rng, 9000), "x" * 30_000])]
    return [*rows, rows[3], (None, shared[1], "aa", "s0"), (None, None, None, None)]


def documents_of(rows):
    """Text by id; all odd rows that repeat an id repeat the text too."""
    return {i: t for i, t, *_ in rows if i is not None}


def test_repeated_lines(spark, odd_rows):
    key = lambda line: re.sub(f"^{SPACE}+|{SPACE}+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, text in documents_of(odd_rows).items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    df = frame(spark, odd_rows)
    for parts in (1, 7):
        got = line_dedup.drop_repeated_lines(df.repartition(parts)).collect()
        assert len(got) == len(odd_rows)
        dropped = 0
        for r in got:
            assert set(r.document.asDict()) == set(df.columns)
            lines = (documents_of(odd_rows).get(r.document.doc_id) or "").split("\n")
            if r.document.doc_id is None:
                assert r.n_dropped == 0
                continue
            kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.document.doc_id]
            assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
            assert (r.document.text or "") == "\n".join(kept)
            dropped += r.n_dropped
        assert dropped > 20
    assert line_dedup.drop_repeated_lines(df.limit(0)).collect() == []


def test_a_line_that_spans_many_partitions(spark):
    rows = [(i, f"the same long enough line\n{i}", "aa", "s") for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = line_dedup.drop_repeated_lines(frame(spark, rows)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.document.doc_id for r in got if not r.n_dropped} == {399}


def brute_groups(rows, n, percent):
    sets = {}
    for i, text in documents_of(rows).items():
        found = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(found[j:j + n]) for j in range(max(1, len(found) - n + 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, percent, block", [(3, 85, 4_000_000), (5, 80, 4_000_000), (3, 85, 1_000)])
def test_near_duplicates(spark, odd_rows, n, percent, block):
    expected = brute_groups(odd_rows, n, percent)
    got = near_dedup.near_duplicates(frame(spark, odd_rows), n, percent / 100, block_shingles=block).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id]
            assert r.kept == (r.component_id == r.doc_id)
    assert len({g for _, g in expected.values()}) < len(expected) - 10


def test_smallest_sets_that_can_be_linked(spark):
    """Of three-word shingles, 6 of 7 in common are a link at 85 %, 5 of 6 are none."""
    words = "one two three four five six seven eight nine".split()
    texts = [(1, " ".join(words)), (2, " ".join(words[:8])), (3, "x " + " ".join(words[:7])), (4, " ".join(words[:7]))]
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 0.85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_dedup.near_duplicates(frame(spark, [])).collect() == []


def test_pairs_at_the_threshold_survive_pruning():
    rng = np.random.default_rng(5)
    for _ in range(200):
        shared = rng.integers(0, 2**63, 170, np.uint64)
        a, b = (np.unique(np.r_[shared, rng.integers(0, 2**63, 15, np.uint64)]) for _ in range(2))
        signatures = np.stack([near_dedup.signature(s) for s in (a, b)]).astype(np.uint8)
        assert near_dedup.verified_links(np.array([1, 2]), signatures, [a, b], 0.85) == [(1, 2)]


def test_quality_metrics(spark, odd_rows):
    got = quality_rules.judge_documents(frame(spark, odd_rows)).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        if r.doc_id is None:
            continue
        text = documents_of(odd_rows)[r.doc_id] or ""
        found = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(found[j:j + 5]) for j in range(len(found) - 4))
        covered = {k for j in range(len(found) - 4) if windows[tuple(found[j:j + 5])] > 1 for k in range(j, j + 5)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge_documents(frame(spark, [])).collect() == []


def test_bad_host_costs_only_documents_that_break_a_rule(spark):
    rng = random.Random(2)
    noisy = lambda: words(rng, 30) + "".join(f" #$%|{rng.randrange(10**6)}" for _ in range(20))
    rows = [(i, noisy() if i % 10 else words(rng, 30), "aa", "bad") for i in range(100)]
    rows += [(1000 + i, words(rng, 30) if i else noisy(), "aa", f"good{i % 5}") for i in range(200)]
    kept = {r.doc_id for r in quality_rules.judge_documents(frame(spark, rows)).where("kept").collect()}
    assert kept == {i for i in range(0, 100, 10)} | set(range(1000, 1200))


def test_gross_rule_breakers_go_on_any_host(spark):
    """Made-up texts on hosts that all fail as often: symbols after every word, tables with bars, and clean ones."""
    rng = random.Random(3)
    junk = lambda: " ".join(w + "***" for w in words(rng, 40).split())
    table = lambda: " ".join(w * 2 + "|" for w in words(rng, 40).split())
    rows = [(i, (junk if i % 20 == 0 else table if i % 20 == 1 else lambda: words(rng, 40))(), "aa", f"s{i // 100}")
            for i in range(400)]
    kept = {r.doc_id for r in quality_rules.judge_documents(frame(spark, rows)).where("kept").collect()}
    assert kept == {i for i in range(400) if i % 20}


def test_segmentations_are_summed():
    pieces = language_id.read_pieces(tokenizer_path("piece_bpe_32k.model"))
    probability = np.random.default_rng(0).random((pieces.size, 2))
    pieces_of = {}

    def piece(text):
        if text not in pieces_of:
            key = np.ones(1, np.uint64)
            for code in language_id.codes([text]):
                key = key * pieces.FACTOR + code
            pieces_of[text] = int(pieces.find(key)[0])
        return pieces_of[text]

    def brute(word):
        """Sum over all segmentations, from the end of the word; in logarithms, as long words underflow."""
        after = [None] * len(word) + [np.zeros(2)]
        for i in reversed(range(len(word))):
            ways = [np.log(probability[piece(word[i:j])]) + after[j] for j in range(i + 1, len(word) + 1)
                    if j == i + 1 or j - i <= 40 and piece(word[i:j])]
            after[i] = np.logaddexp.reduce(ways)
        return after[0]
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    longest = max((p for p in map(model.id_to_piece, range(3, model.get_piece_size())) if p[1:].isalpha()), key=len)
    assert len(longest) > 8 and piece(longest)
    rng = random.Random(2)
    letters = lambda n: "▁" + "".join(rng.choice("abcdeinorstß") for _ in range(n))
    words = ["▁a", "▁banana", longest, longest + "ing", letters(31), letters(32), letters(33), letters(70), letters(3000), "▁" + longest[1:] * 9]
    assert np.allclose(language_id.word_logs(words, probability, pieces), [brute(w) for w in words])


def test_new_words_do_not_fill_the_memory():
    """Texts without a common word, made up for the test, are scored alike, and their words are forgotten in time."""
    pieces = language_id.read_pieces(tokenizer_path("piece_bpe_32k.model"))
    scorer = language_id.TextScorer(np.full((pieces.size, 2), 1 / pieces.size), pieces)
    made_up = map(bytes, itertools.product(b"abcdefghijklmnopqrstuvwxyz", repeat=4))
    first = b" ".join(itertools.islice(made_up, 50_000))
    before, remembered = scorer.score([first])[0], []
    for _ in range(7):
        scorer.score([b" ".join(itertools.islice(made_up, 50_000))])
        remembered.append(len(scorer.known))
    assert max(remembered) <= 250_000
    assert np.allclose(scorer.score([first])[0], before)


def test_languages_of_held_out_texts(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    vocabulary = tokenizer_path("piece_bpe_32k.model")
    models = language_id.learn_languages(documents.where("doc_id % 3 != 1"), vocabulary, per_language=60)
    truth = {r.doc_id: r.lang for r in documents.where("doc_id % 3 = 1").collect()}
    found = {r.doc_id: r for r in language_id.identify_languages(documents, models, vocabulary).collect()}
    assert np.mean([found[i].lang_pred == lang for i, lang in truth.items()]) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_without_letters_have_no_language(spark):
    vocabulary = tokenizer_path("piece_bpe_32k.model")
    rows = [(1, "the cat sat", "en", None), (2, "die katze", "de", None), (3, None, "en", None), (4, "12 .. 3", "en", None),
            (5, "", None, None), (None, "katze", None, None), (1, "the cat sat", "en", None)]
    df = frame(spark, rows)
    got = language_id.identify_languages(df, language_id.learn_languages(df, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [
        (0, "de"), (1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]
    none = language_id.learn_languages(df.where("false"), vocabulary)
    assert {r.lang_pred for r in language_id.identify_languages(df, none, vocabulary).collect()} == {"und"}


def test_packing_is_whole_and_gapless(spark, odd_rows):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for capacity in (64, 2048):
        pieces = packing.pack_documents(frame(spark, odd_rows), path, capacity).collect()
        used = defaultdict(int)
        for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert used[p.sequence_id] == p.offset
            used[p.sequence_id] += p.length
        assert max(used.values()) <= capacity
        own = defaultdict(set)
        for p in pieces:
            own[p.doc_id].add((p.piece, p.start, p.length, p.ids_crc32))
        for i, text in documents_of(odd_rows).items():
            ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
            cut = [ids[j:j + capacity] for j in range(0, len(ids), capacity)]
            assert own[i] == {(k, k * capacity, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cut)}
    assert packing.pack_documents(frame(spark, []), path).collect() == []


def test_plan_matches_best_fit_one_by_one():
    rng = random.Random(4)
    for _ in range(100):
        capacity = rng.randrange(5, 40)
        lengths = Counter(rng.randrange(1, capacity + 1) for _ in range(rng.randrange(60)))
        gaps = []
        for length in sorted(lengths.elements(), reverse=True):
            fits = [g for g in gaps if g >= length]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else capacity) - length)
        places = sorted(packing.plan_places(dict(lengths), capacity))
        sequences = set()
        for (length, first, each, sequence, _), after in zip(places, [*places[1:], (None, 0, 0, 0, 0)]):
            last = after[1] if after[0] == length else lengths[length]
            sequences |= {sequence + k // each for k in range(last - first)}
        assert len(sequences) == len(gaps)


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs, counts = documents, [documents.count()]
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stage(stage(spark, docs, small_dir), "test-stage")
        assert docs.dtypes == documents.dtypes
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] == counts[3] > counts[4] > 0


def test_pipeline_drops_unlearned_languages(spark, mid_dir):
    """Two texts are written for the test: one in Finnish, which no label shows, and letters at random."""
    pipeline = pytest.importorskip("corpus_pipeline")
    documents = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).where("n_chars > 100")
    rng = random.Random(8)
    finnish = ("Kissa nukkuu keittiön pöydällä, kun sade putoaa hiljaa vanhan kaupungin kattojen ylle "
               "eikä kukaan puhu mitään tänä iltana.")
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))
    added = spark.createDataFrame([(-1, finnish, None, "s", 1), (-2, noise, None, "s", 1)], documents.schema)
    kept = {r.doc_id for r in pipeline.known_language(spark, documents.union(added), mid_dir).select("doc_id").collect()}
    assert not kept & {-1, -2}
    assert len(kept) >= 0.995 * documents.count()


def test_pipeline_judges_rows_without_id_by_themselves(spark, mid_dir):
    """Rows without an id are added to every stage: a clean text, and made-up ones that are too short or only letters."""
    pipeline = pytest.importorskip("corpus_pipeline")
    documents = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).where("n_chars between 500 and 5000").limit(300)
    documents = pipeline.stage(documents, "test-documents")
    clean = pipeline.passing_quality(spark, documents.where("lang = 'en'"), mid_dir).first()["text"] + " once more"
    noise = " ".join("".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=6)) for i in range(40))
    rows = [(None, text, None, "s", 1) for text in (clean, "too short", noise)]
    with_rows = documents.union(spark.createDataFrame(rows, documents.schema))
    # A language can't be told from two words, so the second stage isn't held to that row.
    expected = {"quality rules": {clean, noise}, "repeated lines": {clean, "too short", noise},
                "near duplicates": {clean, "too short", noise}}
    for name, stage in pipeline.STAGES[:-1]:
        left = {r.text for r in stage(spark, with_rows, mid_dir).where("doc_id is null").collect()}
        assert left - {"too short"} == {clean} if name == "language" else left == expected[name], name
    packed = pipeline.packed(spark, with_rows, mid_dir).where("doc_id is null and piece = 0")
    assert packed.count() == 3


def test_pipeline_keeps_one_row_of_a_repeated_document(spark, small_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    text, other = words(random.Random(1), 40), words(random.Random(2), 40)
    rows = [(1, text, "aa", "s"), (1, text, "aa", "s"), (2, text, "aa", "s"), (3, other, "aa", "s"), (None, text, "aa", "s")]
    docs = frame(spark, rows).select("doc_id", "text", "lang", "source")
    left = pipeline.one_of_each_group(spark, docs, small_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, text), (1, text), (3, other)]


def test_pipeline_keeps_clashing_columns_and_takes_an_empty_table(spark, small_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    clashing = documents.selectExpr("*", "concat('own ', doc_id) as row_key", "'x' as document")
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, clashing, small_dir)
        assert left.columns == clashing.columns, name
        assert left.count() > 0 and left.where("row_key <> concat('own ', doc_id) or document <> 'x'").count() == 0, name
    docs = documents.where("false")
    for name, stage in pipeline.STAGES:
        docs = pipeline.stage(stage(spark, docs, small_dir), "test-empty")
        assert docs.count() == 0, name
