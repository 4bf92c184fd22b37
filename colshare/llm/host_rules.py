"""Quality rules for documents, with a verdict on the host that they come from.

Each document gets plain signals and a base rule. Documents that just pass the rule are harder
to judge alone, so the failures are also counted by host. A host's failure rate is shrunk
towards the rate of all hosts by a beta prior whose strength is estimated from the hosts
themselves: a host with two documents says little, one with thousands speaks for itself.
On hosts whose shrunk rate is above that of all documents, a document with signs of junk gets no
benefit of the doubt: it must also pass the strict rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshare.llm.columns import BLANKS, let, text_or_empty, words
from colshare.session import materialize, new_work_dir

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
# A sortable long: the window hash's upper bits, then the window's position.
PLACE_BITS = 27


def count_chars(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line of the text."""
    return let(F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
               lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def repeated_words(tokens: Column, window: int = WINDOW_WORDS) -> Column:
    """Words covered by windows of ``window`` words that the text holds twice or more.

    The windows' hashes are sorted with their positions, so that equal windows are neighbours;
    the positions of those, in order, tell how many words their union covers. The work grows
    as n log n with the text.
    """
    place = (1 << PLACE_BITS) - 1

    def covered(hashes: Column) -> Column:
        at = lambda x: x.bitwiseAND(F.lit(place)).cast("int")
        packed = F.sort_array(F.transform(
            hashes, lambda h, i: h.bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))))
        # Neighbours are compared by their whole hashes.
        same = lambda x, other: F.coalesce(F.get(hashes, at(x)) == F.get(hashes, at(other)), F.lit(False))
        repeated = let(packed, lambda own: F.filter(
            own, lambda x, i: same(x, F.get(own, i - 1)) | same(x, F.get(own, i + 1))))
        steps = let(F.sort_array(F.transform(repeated, at)), lambda p: F.transform(
            p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(window)), F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def of(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - window),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        return F.when(F.size(w) <= window, F.lit(0).cast("long")).otherwise(let(hashes, covered))

    return let(tokens, of)


def document_signals(docs: DataFrame, text_col: str = "text", keep: dict[str, str] | None = None) -> DataFrame:
    """Per document: n_words, word_chars (code points in words), n_symbols, n_dup_lines and
    n_repeat_words, besides the columns ``keep`` (input name: output name). NULL is empty."""
    text = text_or_empty(text_col)
    counted = docs.select(*[F.col(c).alias(n) for c, n in (keep or {}).items()], F.struct(
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                            repeated_words(w).alias("n_repeat_words"))).alias("w")).alias("s"))
    return counted.select(*(keep or {}).values(), "s.w.n_words", "s.word_chars", "s.n_symbols",
                          "s.n_dup_lines", "s.w.n_repeat_words")


def base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def strict_failed() -> Column:
    """What a document from a bad host must not show: a tenth of its words or more repeated, a
    symbol for every second word, or a repeated line for every 20 words."""
    return (10 * F.col("n_repeat_words") > F.col("n_words")) | (2 * F.col("n_symbols") > F.col("n_words")) \
        | (20 * F.col("n_dup_lines") > F.col("n_words"))


def host_rates(judged: DataFrame, host_col: str = "host", failed_col: str = "failed") -> DataFrame:
    """Per host: documents, failures, and the failure rate under an empirical beta prior.

    The prior's mean is the rate of all documents; its strength follows from how much the hosts'
    rates spread beyond what chance gives (method of moments), from 1 to 10,000 documents' worth.
    NULL is a host of its own. ``overall`` is the rate of all documents.
    """
    hosts = judged.groupBy(host_col).agg(F.count(F.lit(1)).alias("docs"),
                                         F.sum(F.col(failed_col).cast("long")).alias("failures"))
    docs, failures, squares, n = hosts.agg(
        F.sum("docs"), F.sum("failures"),
        F.sum(F.col("failures") * F.col("failures") / F.col("docs")), F.count(F.lit(1))).first()
    mean, strength = beta_prior(docs or 0, failures or 0, squares or 0.0, n)
    rate = (F.col("failures") + F.lit(mean * strength)) / (F.col("docs") + F.lit(strength))
    return hosts.withColumns({"rate": rate, "overall": F.lit(mean)})


def beta_prior(docs: int, failures: int, squares: float, hosts: int) -> tuple[float, float]:
    """The prior's mean and strength from totals over the hosts; ``squares`` is the sum of
    failures^2 / documents."""
    if not docs:
        return 0.0, 1.0
    mean = failures / docs
    variance = mean * (1 - mean)
    chance = variance * hosts / docs  # what the rates would spread if all hosts were alike
    if variance <= chance:
        return mean, 10_000.0
    alike = (squares / docs - mean * mean - chance) / (variance - chance)
    return mean, min(10_000.0, max(1.0, 1 / max(alike, 1e-9) - 1))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          max_host_ratio: float = 1.0, work_dir: str | None = None) -> DataFrame:
    """Signals and verdict for every row of ``docs``: base_failed, the host's shrunk failure
    ``host_rate``, and ``kept``. Hosts with more than ``max_host_ratio`` times the failures of all
    documents must pass the strict rule too. Empty texts fail the base rule; repeated rows count as
    documents of their own; an empty table gives no rows."""
    work = work_dir or new_work_dir(docs.sparkSession, "host-rules")
    signals = materialize(document_signals(docs, text_col, {id_col: "doc_id", host_col: "host"})
                          .withColumn("base_failed", base_failed()), work + "/signals")
    rates = host_rates(signals, failed_col="base_failed").select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"),
        (F.col("rate") > F.col("overall") * max_host_ratio + 1e-12).alias("bad_host"))
    rates = materialize(rates, work + "/hosts")
    joined = signals.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left")
    kept = ~F.col("base_failed") & ~(F.col("bad_host") & strict_failed())
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "host_rate")
