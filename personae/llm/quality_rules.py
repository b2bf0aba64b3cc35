"""Quality rules on documents and on the hosts they come from.

Each document is measured and tested on its own.  A host's rate of failing
documents is shrunk towards that of all hosts with a beta prior fitted to them, so
a host with few documents isn't judged by chance.  Documents that break a basic rule
go.  Of the further rules each has a limit, and how far a document may exceed it
depends on how its host compares with the whole corpus: not at all on a bad host, and
never grossly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from personae.llm.text import as_bytes, map_rows
from personae.sources.storage import stage

SYMBOLS, WHITE_SPACE = b"#*$%&|<>", b" \t\n\x0b\x0c\r"
# Texts to measure at a time.
TEXTS_AT_ONCE = 1000
WINDOW = 5
WINDOW_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                           0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Beyond these shares a document breaks a further rule.
MAX_SYMBOL_SHARE, MAX_DUP_LINE_SHARE, MEAN_WORD_CHARS = 0.1, 0.3, (3, 12)
# So many times a limit is too much on a host like the whole corpus, and on any host.
USUAL_EXCESS, GROSS_EXCESS = 2.0, 3.0
# Bounds on the number of documents that the prior weighs as much as.
PRIOR_WEIGHT = (1.0, 1000.0)


def count_repeat_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[i:i + n] * WINDOW_FACTORS[i] for i in range(WINDOW))
    windows ^= windows >> np.uint64(32)
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    starts = np.zeros(len(words) + 1, np.int64)
    found = np.unique(np.r_[order[1:][equal], order[:-1][equal]])
    starts[found] += 1
    starts[found + WINDOW] -= 1
    return int((np.cumsum(starts) > 0).sum())


def measure(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The ``METRICS`` of a text and its number of lines with a word."""
    words = text.split()
    chars = len(text) if text.isascii() else len(text.decode())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), chars - sum(map(text.count, (bytes([c]) for c in WHITE_SPACE))),
            sum(map(text.count, (bytes([c]) for c in SYMBOLS))), len(lines) - len(set(lines)),
            count_repeat_words(words), len(lines))


def measure_documents(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``host``, the metrics, ``base_failed``, ``excess`` and ``any_failed`` of every document row.

    ``excess`` is the largest multiple of a further rule's limit that the document reaches.
    """
    def apply(batch: pa.RecordBatch) -> dict:
        rows = [measure(t) for t in as_bytes(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "host": batch.column("host")} | {
            name: pa.array(column, pa.int64()) for name, column in zip([*METRICS, "n_lines"], zip(*rows))}
    metrics = map_rows(documents.selectExpr("cast(doc_id as long) doc_id", "text", "cast(source as string) host", *carried), apply,
                       "doc_id long, host string, " + ", ".join(f"{m} long" for m in [*METRICS, "n_lines"]),
                       rows=TEXTS_AT_ONCE, carried=carried)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    low, high = MEAN_WORD_CHARS
    other = ((F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"))
             | (F.col("n_dup_lines") > MAX_DUP_LINE_SHARE * F.col("n_lines"))
             | (F.col("word_chars") < low * F.col("n_words")) | (F.col("word_chars") > high * F.col("n_words")))
    # A text without words fails anyway; 1 in place of 0 only keeps the divisions defined.
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    excess = F.greatest(F.col("n_symbols") / chars / MAX_SYMBOL_SHARE, F.col("n_dup_lines") / lines / MAX_DUP_LINE_SHARE,
                        low * words / chars, chars / words / high)
    return (metrics.withColumn("base_failed", base).withColumn("excess", excess)
            .withColumn("any_failed", base | other).drop("n_lines"))


def host_rates(measured: DataFrame) -> DataFrame:
    """``host``, its ``docs``, ``fail_rate`` and ``allowed_excess``.

    The rate is shrunk with a beta prior fitted by moments to all hosts.  The odds of
    failing in the whole corpus, divided by those on the host, scale ``USUAL_EXCESS``.
    """
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("docs"),
                                         F.sum(F.col("any_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("docs")
    row = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("docs").alias("docs"), F.sum("failed").alias("failed"),
                    F.var_samp(rate).alias("spread"), F.avg(1 / F.col("docs")).alias("per_doc")).first()
    mean = (row["failed"] or 0) / (row["docs"] or 1)
    chance = mean * (1 - mean)
    # What the rates vary by beyond chance tells how alike the hosts are.
    spread = (row["spread"] or 0) - chance * (row["per_doc"] or 0)
    weight = min(max(chance / spread - 1 if spread > 0 else PRIOR_WEIGHT[1], PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1])
    shrunk = hosts.select("host", "docs", ((F.col("failed") + mean * weight) / (F.col("docs") + weight)).alias("fail_rate"))
    # Where no document fails, or every one, all hosts are alike.
    odds = F.try_divide(mean * (1 - F.col("fail_rate")), (1 - mean) * F.col("fail_rate"))
    allowed = F.least(F.greatest(F.coalesce(odds, F.lit(1.0)) * USUAL_EXCESS, F.lit(1.0)), F.lit(GROSS_EXCESS))
    return shrunk.withColumn("allowed_excess", allowed)


def judge_documents(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the metrics, ``base_failed``, ``host_fail_rate`` and ``kept`` of every document row.

    Words are runs without ASCII white space.  A null or empty text has no words and
    fails.  Documents without ``source`` share one host.  Repeated rows each count
    and are judged alike; a null ``doc_id`` stays null.  ``carried`` names further long
    columns to return.
    """
    measured = stage(measure_documents(documents, carried), "document-metrics")
    hosts = stage(host_rates(measured), "host-rates").select(F.col("host").alias("of_host"), "fail_rate", "allowed_excess")
    return (measured.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
            .select("doc_id", *carried, *METRICS, "base_failed", F.col("fail_rate").alias("host_fail_rate"),
                    (~F.col("base_failed") & ~(F.col("any_failed") & (F.col("excess") >= F.col("allowed_excess")))).alias("kept")))
