"""Find licence notices with ordered signature rules.

A rule is a regular expression over a text's words (lower case, one blank between them), with a
label, a priority and a keyword that every match contains. Only places where the keyword stands
are looked at: the words around it form a window, and the window is tested against the rules of
that keyword alone. A detection inside a longer one is suppressed ("cc by" inside "licensed under
cc by nc 4 0"), and of several over the same words the rule of the best priority stays.

The rules come from licence names, each written as one expression, and from the ways in which
texts put a licence name into a notice.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colshare.llm.columns import LOWER, UPPER, let, text_or_empty
from colshare.session import materialize, new_work_dir

# Separators between words once A-Z are lower case; the same with A-Z still in place.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK_ANY_CASE = r"(?:[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++)"
WINDOW_WORDS = 12
MARK = "\x01"  # stands before a window's own keyword; no word contains it

BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# label: (keyword, expression for the name)
NAMES = {
    "mit": ("mit", "mit"),
    "x11": ("x11", "x11"),
    "isc": ("isc", "isc"),
    "apache-1.1": ("apache", "apache( software)?( licen[sc]e)?( version| v)? 1 1"),
    "apache-2": ("apache", "apache( software)?( licen[sc]e)?( version| v)? 2( 0)?"),
    "gpl": ("general", "(gnu )?general public licen[sc]e"),
    "gpl-2": ("general", "(gnu )?general public licen[sc]e( version| v)? 2( 0)?"),
    "gpl-3": ("general", "(gnu )?general public licen[sc]e( version| v)? 3( 0)?"),
    "gpl-2-short": ("gpl", "(gnu )?gpl( version| v)? 2( 0)?"),
    "gpl-3-short": ("gpl", "(gnu )?gpl( version| v)? 3( 0)?"),
    "lgpl": ("lesser", "(gnu )?lesser general public licen[sc]e( version| v)?( 2 1| 3)?( 0)?"),
    "lgpl-short": ("lgpl", "(gnu )?lgpl( version| v)?( 2 1| 3)?( 0)?"),
    "agpl": ("affero", "(gnu )?affero general public licen[sc]e( version| v)?( 3)?( 0)?"),
    "agpl-short": ("agpl", "(gnu )?agpl( version| v)?( 3)?( 0)?"),
    "gfdl": ("documentation", "(gnu )?free documentation licen[sc]e( version| v)?( 1 [123])?"),
    "bsd": ("bsd", "bsd( style)?"),
    "bsd-2-clause": ("bsd", "(simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    "bsd-3-clause": ("bsd", "(new bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    "bsd-4-clause": ("bsd", "(original bsd|bsd 4 clause|4 clause bsd|four clause bsd)"),
    "mpl-1.1": ("mozilla", "mozilla public licen[sc]e( version| v)? 1 1"),
    "mpl-2": ("mozilla", "mozilla public licen[sc]e( version| v)?( 2)?( 0)?"),
    "epl": ("eclipse", "eclipse public licen[sc]e( version| v)?( [12])?( 0)?"),
    "cddl": ("cddl", "cddl( version| v)?( 1)?( [01])?"),
    "eupl": ("eupl", "eupl( version| v)?( 1)?( [12])?"),
    "cc0": ("cc0", "cc0( 1)?( 0)?"),
    "cc-by": ("by", "(cc|creative commons) by( [1-4])?( 0| 5)?"),
    "cc-by-sa": ("sa", "(cc|creative commons) by sa( [1-4])?( 0| 5)?"),
    "cc-by-nd": ("nd", "(cc|creative commons) by nd( [1-4])?( 0| 5)?"),
    "cc-by-nc": ("nc", "(cc|creative commons) by nc( [1-4])?( 0| 5)?"),
    "cc-by-nc-sa": ("nc", "(cc|creative commons) by nc sa( [1-4])?( 0| 5)?"),
    "cc-by-nc-nd": ("nc", "(cc|creative commons) by nc nd( [1-4])?( 0| 5)?"),
    "cc-attribution": ("attribution", "creative commons attribution( [1-4])?( 0| 5)?( international| unported)?"),
    "cc-attribution-sa": ("attribution", "creative commons attribution share ?alike( [1-4])?( 0| 5)?"),
    "cc-attribution-nc": ("attribution", "creative commons attribution non ?commercial( [1-4])?( 0| 5)?"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl( version| v)?( 2)?"),
    "zlib": ("zlib", "zlib( libpng)?"),
    "boost": ("boost", "boost( software)?( licen[sc]e)?( version| v)?( 1)?( 0)?"),
    "artistic": ("artistic", "artistic( licen[sc]e)?( version| v)?( [12])?( 0)?"),
    "python": ("python", "python( software foundation)?( licen[sc]e)?( version| v)?( 2)?"),
    "php": ("php", "php( licen[sc]e)?( version| v)?( 3)?( 0?1)?"),
    "postgresql": ("postgresql", "postgresql"),
    "openssl": ("openssl", "openssl"),
    "ofl": ("font", "(sil )?open font licen[sc]e( version| v)?( 1)?( 1)?"),
    "ms-pl": ("microsoft", "microsoft public licen[sc]e"),
    "ms-rl": ("microsoft", "microsoft reciprocal licen[sc]e"),
    "odbl": ("database", "open (data commons open )?database licen[sc]e( version| v)?( 1)?( 0)?"),
    "sspl": ("server", "server side public licen[sc]e( version| v)?( 1)?"),
    "elastic": ("elastic", "elastic( licen[sc]e)?( version| v)?( 2)?( 0)?"),
    "busl": ("source", "business source licen[sc]e( version| v)?( 1)?( 1)?"),
    "public-domain": ("domain", "public domain"),
}
# In order of priority: expression around a name, confidence.
NOTICES = [
    ("spdx licen[sc]e identifier {}", 1.0),
    ("(licensed|released|distributed|published|provided|available) (\\S+ )?under (the )?(terms of (the )?)?{}( licen[sc]e)?", 0.95),
    ("(governed by|subject to) (the )?(terms of (the )?)?{}( licen[sc]e)?", 0.9),
    ("(under|in) (the )?(terms of (the )?)?{}( licen[sc]e)?", 0.8),
    ("licen[sc]e (is )?(the )?{}", 0.7),
    ("(the )?{} licen[sc]e", 0.6),
]


def rules() -> list[tuple[str, str, str, int, float]]:
    """All rules as (keyword, expression, label, priority, confidence); a notice's priority is
    its place in the list, 0 first. The expression matches only around a marked keyword."""
    return [(keyword, f"(?<!\\S){notice.format(f'({name.replace(keyword, MARK + keyword)})')}(?!\\S)", label.removesuffix("-short"), rank, score)
            for label, (keyword, name) in NAMES.items() for rank, (notice, score) in enumerate(NOTICES)]


def rule_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rules(), "keyword string, pattern string, label string, priority int, confidence double")


def text_gate(phrases: Mapping[str, str]) -> str:
    """An expression that finds something in every text in which a phrase or a rule does: their own
    expressions, over the text as it is instead of over its words."""
    names = "|".join(name for _, name in NAMES.values())
    either = "|".join([*phrases, *[notice.format(f"({names})") for notice, _ in NOTICES]])
    either = either.replace("\\S+ ", f"{WORD_ANY_CASE}+ ").replace(" ", BREAK_ANY_CASE)
    letter = WORD_ANY_CASE.removesuffix("+")
    return f"(?i)(?<!{letter})(?:{either})(?!{letter})"


def phrase_places(tokens: Column, phrases: Mapping[str, str]) -> Column:
    """Every (start, label) at which a phrase's words stand one after another."""
    def places(phrase: str, label: str) -> Column:
        parts = phrase.split(" ")

        def here(i: Column) -> Column:
            return reduce(and_, [F.get(tokens, i + k) == word for k, word in enumerate(parts)])

        starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(tokens) - len(parts), F.lit(0))), here)
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    return F.concat(*[places(phrase, label) for phrase, label in phrases.items()])


def keyword_windows(tokens: Column, keywords: list[str]) -> Column:
    """(from, keyword, window) for every place of a keyword: the words around it, with a mark before
    the keyword in this place, and the index of the first."""
    known = F.array(*map(F.lit, keywords))
    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0))),
                      lambda i: F.array_contains(known, F.get(tokens, i)))

    def window(i: Column) -> Column:
        start = F.greatest(i - WINDOW_WORDS, F.lit(0))
        marked = F.array(F.concat(F.lit(MARK), F.get(tokens, i)))
        return F.struct(start.alias("from"), F.get(tokens, i).alias("keyword"), F.array_join(F.concat(
            F.slice(tokens, start + 1, i - start), marked, F.slice(tokens, i + 2, WINDOW_WORDS)), " ").alias("window"))

    return F.transform(places, window)


def detections(windows: DataFrame, table: DataFrame) -> DataFrame:
    """Surviving detections as (text_key, start, end, label, confidence).

    ``windows`` has (text_key, from, keyword, window). ``table`` has a fixed number of rules, so it is
    broadcast. Words are counted from 0, ``end`` is the first word after the match.
    """
    hits = windows.join(F.broadcast(table), "keyword") \
        .withColumn("match", F.expr("regexp_extract(window, pattern, 0)")).where("match != ''")
    gaps = lambda text: F.length(text) - F.length(F.translate(text, " ", ""))
    start = F.col("from") + gaps(F.expr("left(window, instr(window, match) - 1)"))
    hits = hits.select("text_key", start.alias("start"), (start + gaps(F.col("match")) + 1).alias("end"),
                       "label", "priority", "confidence")
    # In this order a detection lies inside an earlier one exactly if it doesn't end later.
    earlier = Window.partitionBy("text_key").orderBy("start", F.desc("end"), "priority", "label") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return hits.withColumn("_reach", F.max("end").over(earlier)) \
        .where("_reach IS NULL OR end > _reach").drop("_reach", "priority")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = BASE_PHRASES, work_dir: str | None = None) -> DataFrame:
    """Licence labels of every row of ``docs``.

    ``phrases`` are counted wherever their words stand in a row: ``n_base`` places, ``first_word`` and
    ``last_word`` the first and last start, ``base_labels``. ``labels`` adds those of the rules; ``score`` is
    the best confidence, 1 if a phrase was found and 0 if nothing was. NULL texts have no words.
    Equal texts are scanned by the rules once.
    """
    spark = docs.sparkSession
    work = work_dir or new_work_dir(spark, "licenses")
    text = text_or_empty(text_col)
    keywords = sorted({r[0] for r in rules()})
    tokens = F.filter(F.split(F.translate(text, UPPER, LOWER), BREAK), lambda w: w != "")
    found = F.when(text.rlike(text_gate(phrases)), let(tokens, lambda w: F.struct(
        phrase_places(w, phrases).alias("places"), keyword_windows(w, keywords).alias("windows"))))
    scanned = docs.select(F.col(id_col).alias("doc_id"),
                          F.regexp_count(text, F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"),
                          F.md5(text).alias("text_key"), found.alias("found"))
    scanned = materialize(scanned.select("doc_id", "n_words", F.when(F.size("found.windows") > 0, F.col("text_key")).alias("text_key"),
                                         "found.places", "found.windows"), work + "/scanned")
    once = scanned.where("text_key IS NOT NULL").groupBy("text_key").agg(F.first("windows").alias("windows"))
    windows = once.select("text_key", F.explode("windows").alias("w")).select("text_key", "w.*").distinct()
    ruled = detections(windows, rule_table(spark)).groupBy("text_key").agg(
        F.collect_set("label").alias("ruled"), F.max("confidence").alias("confidence"))
    plain = scanned.where("text_key IS NULL").withColumns(
        {"ruled": F.lit(None).cast("array<string>"), "confidence": F.lit(None).cast("double")})
    every = scanned.where("text_key IS NOT NULL").join(ruled, "text_key", "left").unionByName(plain)
    nothing = F.array().cast("array<string>")
    places = F.coalesce("places", F.array().cast("array<struct<start:int,label:string>>"))
    base = F.array_sort(F.array_distinct(places["label"]))
    return every.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places["start"]).cast("long").alias("first_word"),
        F.array_max(places["start"]).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("ruled", nothing))), ",").alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.coalesce("confidence", F.lit(0.0))).alias("score"))
