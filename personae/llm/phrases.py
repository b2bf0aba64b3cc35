"""Phrases of two to five words that occur together more often than their parts suggest.

Counting rests on weighted automata over words: every state is a phrase, and its
weight is how often the phrase occurs.  Each shard of the corpus turns its texts into
sorted, counted word sequences; these meet by ranges of their prefixes, where automata
are built along the sorted sequences and sum the weights of all shards.  Only states
whose phrase is frequent go on, so a task holds no more than one batch.  A phrase's
parts are phrases too, so the table of weights composed with itself gives their counts.

A first pass counts word pairs in a table of fixed size.  Sequences end where a pair
can't be frequent, which saves most of the data without touching any result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from personae.llm.text import as_bytes
from personae.sources.storage import stage

LONGEST = 5
# Entries of the table of word pairs, whatever the size of the corpus.
PAIR_SLOTS = 1 << 24
# A shard of the corpus: about so many bytes of text.
SHARD_BYTES = 6 << 20
BREAKS = re.compile(rb"[.,;:!?\x0a-\x0d]")
WORD, SPACE, BREAK = 0, 1, 2
KIND = np.full(256, WORD, np.uint8)
KIND[[0x20, 0x09]] = SPACE
KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = BREAK
UNKNOWN_LANGUAGE = "und"
PLACE_FACTORS = np.random.default_rng(0).integers(1 << 63, size=64, dtype=np.uint64)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """Texts and their languages, about ``SHARD_BYTES`` at a time; longer texts are cut between pieces."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(as_bytes(batch.column("text")), as_bytes(batch.column("lang"))):
            start = 0
            while start < len(text):
                cut = BREAKS.search(text, start + SHARD_BYTES) if len(text) - start > SHARD_BYTES else None
                end = cut.end() if cut else len(text)
                texts.append(text[start:end])
                langs.append(lang)
                size, start = size + end - start, end
                if size >= SHARD_BYTES:
                    yield texts, langs
                    texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


def hash_words(words: pa.Array) -> np.ndarray:
    """A number for each word, the same in every shard; different words rarely share one."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    data = np.frombuffer(data or b"", np.uint8)[:offsets[-1]]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(PLACE_FACTORS[place % len(PLACE_FACTORS)] * data, dtype=np.uint64)])
    return summed[offsets[1:]] - summed[offsets[:-1]]


class Shard:
    """The words of some texts as numbers: ``words``, the ``lang`` of each, and whether the ``next`` one follows it."""

    def __init__(self, texts: list[bytes], langs: list[bytes]):
        data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
        kind = KIND[data]
        inside = np.concatenate([[False], kind == WORD, [False]])
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])]).dictionary_encode()
        self.vocabulary = pc.unique(pa.concat_arrays([words.dictionary, pa.array(langs, pa.binary())]))
        self.words = words.indices.to_numpy()
        of_text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        self.lang = pc.index_in(pa.array(langs, pa.binary()), self.vocabulary).to_numpy()[of_text]
        piece = np.cumsum(kind == BREAK, dtype=np.int32)[starts]
        self.next = piece[1:] == piece[:-1]

    def pair_slots(self) -> np.ndarray:
        """For each word but the last, the slot of the pair that it forms with the next one."""
        hashes = hash_words(self.vocabulary)
        first, second, lang = hashes[self.words[:-1]], hashes[self.words[1:]], hashes[self.lang[:-1]]
        mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F) + lang
        mixed ^= mixed >> np.uint64(29)
        return (mixed * np.uint64(0x165667B19E3779F9) >> np.uint64(40)).astype(np.int64)

    def sequences(self, follows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Distinct sequences of a language and up to five words, in order, and how often each occurs.

        One starts at every word and runs on while ``follows`` says so.
        """
        n, bits = len(self.words), int(len(self.vocabulary)).bit_length()
        columns, going = [self.lang + 1, self.words + 1], np.ones(n, bool)
        for ahead in range(1, LONGEST):
            going = going & np.concatenate([follows[ahead - 1:], np.zeros(min(ahead, n), bool)])[:n]
            columns.append(np.where(going, np.concatenate([self.words[ahead:], np.zeros(min(ahead, n), np.int32)])[:n] + 1, 0))
        # As many columns as fit share one number, which is faster to sort.
        packed, per_key = [], 63 // bits
        for i in range(0, len(columns), per_key):
            key = np.zeros(n, np.int64)
            for column in columns[i:i + per_key]:
                key = key << bits | column
            packed.append(key)
        order = np.lexsort(packed[::-1])
        new = np.zeros(n, bool)
        new[:1] = True
        for key in packed:
            new[1:] |= key[order][1:] != key[order][:-1]
        firsts = np.flatnonzero(new)
        chosen = order[firsts]
        names = escaped(self.vocabulary)
        parts = [names.take(pa.array(c[chosen] - 1, mask=c[chosen] == 0)) for c in columns]
        keys = pc.binary_join_element_wise(*parts, pa.scalar(b"\x00", pa.binary()), null_handling="skip")
        return keys, np.diff(np.append(firsts, n))


def escaped(words: pa.Array) -> pa.Array:
    """The words without zero bytes, in unchanged order, so that zero bytes can stand between them."""
    if not pc.any(pc.match_substring_regex(words, "[\\x00\\x01]")).as_py():
        return words
    return pa.array([w.replace(b"\x01", b"\x01\x02").replace(b"\x00", b"\x01\x01") for w in words.to_pylist()], pa.binary())


def unescaped(word: bytes) -> bytes:
    return word.replace(b"\x01\x01", b"\x00").replace(b"\x01\x02", b"\x01")


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many word pairs of a task's texts fall in each slot."""
    counts = np.zeros(PAIR_SLOTS, np.int32)
    for texts, langs in shards(batches):
        shard = Shard(texts, langs)
        if len(shard.words) > 1:
            np.add.at(counts, shard.pair_slots()[shard.next], 1)
    used = np.flatnonzero(counts)
    for i in range(0, len(used), 100_000):
        part = used[i:i + 100_000]
        yield pa.RecordBatch.from_pydict({"slot": part, "pairs": counts[part].astype(np.int64)})


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """For every slot, whether the pairs in it may occur ``least`` times: a bitmap of fixed size."""
    slots = (texts.mapInArrow(count_pairs, "slot long, pairs long").groupBy("slot")
             .agg(F.sum("pairs").alias("pairs")).where(F.col("pairs") >= least).withColumn("place", F.col("slot") + 1))
    rows = (slots.groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    found = np.zeros((PAIR_SLOTS >> 15, 4096), np.uint8)
    for row in rows:
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def count_sequences(bitmap) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(bitmap.value, bitorder="little").view(bool)
        for texts, langs in shards(batches):
            shard = Shard(texts, langs)
            if len(shard.words):
                keys, counts = shard.sequences(shard.next & frequent[shard.pair_slots()])
                for i in range(0, len(counts), 50_000):
                    yield pa.RecordBatch.from_pydict({"sequence": keys[i:i + 50_000], "times": counts[i:i + 50_000]})
    return run


class CountAutomaton:
    """Weighted acyclic automaton of sorted sequences: a state for each distinct beginning, level by level.

    ``codes`` has a row for each sequence and a column for each level (-1 beyond its end);
    the weight of a state is the sum over all sequences that pass through it.
    """

    def __init__(self, sequences: pa.Array, times: np.ndarray):
        parts = pc.split_pattern(sequences, "\x00")
        words = parts.flatten().dictionary_encode()
        lengths = pc.list_value_length(parts).to_numpy()
        self.vocabulary = words.dictionary
        self.codes = np.full((len(lengths), LONGEST + 1), -1, np.int32)
        self.codes[np.arange(LONGEST + 1) < lengths[:, None]] = words.indices.to_numpy()
        self.before = np.concatenate([[0], np.cumsum(times)])

    def frequent_states(self, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each level, its frequent states: a sequence through each, and the weights.

        The first and the last state of a level may go on in the sequences before and after
        these, so they count as frequent.
        """
        n = len(self.codes)
        changed = np.ones(n, bool)
        changed[1:] = False
        for level in range(LONGEST + 1):
            changed[1:] |= self.codes[1:, level] != self.codes[:-1, level]
            starts = np.flatnonzero(changed)
            weights = self.before[np.append(starts[1:], n)] - self.before[starts]
            wanted = weights >= least
            wanted[[0, -1]] = True
            wanted &= self.codes[starts, level] >= 0
            yield level, starts[wanted], weights[wanted]


def union_range(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum the weights of a sorted range of sequences of all shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            automaton = CountAutomaton(batch.column("sequence"), batch.column("times").to_numpy())
            for level, rows, weights in automaton.frequent_states(least):
                codes, places = np.unique(automaton.codes[rows, :level + 1], return_inverse=True)
                names = [unescaped(w).decode() for w in automaton.vocabulary.take(pa.array(codes)).to_pylist()]
                paths = places.reshape(len(rows), level + 1).tolist()
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([names[p[0]] for p in paths], pa.string()),
                    "phrase": pa.array([" ".join([names[i] for i in p[1:]]) for p in paths], pa.string()),
                    "n_words": pa.array([level] * len(paths), pa.int32()), "times": weights})
    return run


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``times`` of all phrases found ``least`` times, up to five words.

    The row of a language with an empty phrase of 0 words counts all its words.
    """
    spark = documents.sparkSession
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    bitmap = spark.sparkContext.broadcast(frequent_pairs(texts, least))
    sequences = stage(texts.mapInArrow(count_sequences(bitmap), "sequence binary, times long"), "word-sequences")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    states = (sequences.repartitionByRange(ranges, "sequence").sortWithinPartitions("sequence")
              .mapInArrow(union_range(least), "lang string, phrase string, n_words int, times long"))
    return (states.groupBy("lang", "phrase", "n_words").agg(F.sum("times").alias("times"))
            .where((F.col("times") >= least) | (F.col("n_words") == 0)))


def collocations(documents: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends; words
    end at spaces and tabs.  ``a`` counts a phrase, ``l`` and ``r`` the two parts of its
    weakest cut, ``n`` all words of the language, and ``score`` is 1000 a n / (l r), rounded
    down.  A phrase goes if a longer one holds it every time it occurs.  Ties in score go
    to the more frequent phrase, then to the smaller text.

    Null and empty texts have no words; a null ``lang`` is ``und``; repeated rows each
    count; other columns are ignored; an empty table gives no rows.
    """
    counts = stage(phrase_counts(documents, least), "phrase-counts")
    phrases = counts.where("n_words > 0").select("lang", "phrase", "times")
    words = F.split("phrase", " ")
    candidates = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("times").alias("a"), words.alias("words"))

    # A phrase within a longer one is as frequent as that only if it never occurs alone.
    within = candidates.where("n_words > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice("words", F.lit(1), F.col("n_words") - 1), " "),
        F.array_join(F.slice("words", F.lit(2), F.col("n_words") - 1), " "))).alias("phrase")).distinct()
    whole = candidates.join(within, ["lang", "phrase", "a"], "left_anti")

    cuts = (whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .select("lang", "phrase", "a", "cut",
                    F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("cut") + 1, F.col("n_words") - F.col("cut")), " ").alias("right")))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    # Staged, so that Spark knows it has a row for each language only.
    totals = stage(counts.where("n_words = 0").select("lang", F.col("times").alias("n")), "language-sizes")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) "
                                          "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
