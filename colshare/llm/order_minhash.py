"""Order MinHash: text fingerprints that are sensitive to edit distance.

A text's k-mers are its runs of three tokens, numbered by occurrence, so that a repeated run
counts as often as it stands there. Tokens are words; of words of over 16 characters, such as texts
written without blanks, and of texts of fewer than 200, they are the single characters. Hashing the numbered k-mers deals them into buckets; the
two with the smallest hashes of each bucket, put back in text order, form a tuple, and the
tuples' hashes form the fingerprint. Texts with the same k-mers in another order, or with other
repetitions, get other tuples, which a plain MinHash cannot tell.

Everything is array expressions whose work grows as n log n with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colshare.llm.columns import let, text_or_empty, words
from colshare.session import shuffle_partitions

KMER_WORDS = 3
SHORT_TEXT, LONG_WORD = 200, 16
VISIBLE = r"[^\x20\x09-\x0D]"
TUPLE = 2
BUCKET_BITS = 5
PLACE_BITS = 27
DIGITS = 4
EMPTY = "-" * DIGITS


def tokens(text: Column) -> Column:
    """Words in order, or single characters where words are long or the text is short."""
    unit = f"(?<!{VISIBLE}){VISIBLE}{{1,{LONG_WORD}}}+(?!{VISIBLE})|{VISIBLE}"
    every = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.length(text) < SHORT_TEXT, every(VISIBLE)) \
        .when(text.rlike(f"(?<!{VISIBLE}){VISIBLE}{{{LONG_WORD + 1}}}"), every(unit)).otherwise(words(text))


def fingerprint(text: Column) -> Column:
    """The fingerprint as text: for each of 32 buckets four hex digits, or ``----`` if no k-mer
    fell into it. A text of fewer than three tokens is one k-mer; one without any has none.
    Equal texts have equal fingerprints."""
    place = (1 << PLACE_BITS) - 1
    upper = lambda h: h.bitwiseAND(F.lit(~place))
    at = lambda x: x.bitwiseAND(F.lit(place)).cast("int")
    bucket = lambda x: F.shiftrightunsigned(x, 64 - BUCKET_BITS).cast("int")

    def kmers(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - KMER_WORDS, F.lit(0)))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(KMER_WORDS)])))

    def numbered(own: Column) -> Column:
        """Sorted (k-mer, position) longs to (hash of k-mer and occurrence, position) longs:
        an occurrence's number is its place in the run of its k-mer."""
        ends = F.filter(F.transform(own, lambda x, i: F.when(
            (i == F.size(own) - 1) | (upper(F.get(own, i + 1)) != upper(x)), i)), lambda e: e.isNotNull())

        def runs(e: Column) -> Column:
            begin = lambda j: F.coalesce(F.get(e, j - 1) + 1, F.lit(0))
            return F.flatten(F.transform(e, lambda end, j: F.transform(
                F.slice(own, begin(j) + 1, end - begin(j) + 1),
                lambda x, o: upper(F.xxhash64(upper(x), o)).bitwiseOR(x.bitwiseAND(F.lit(place))))))

        return let(ends, runs)

    def tuples(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, i: upper(h).bitwiseOR(i.cast("long"))))
        ordered = F.sort_array(let(packed, numbered))
        # Sorting has put each bucket's items together; the first TUPLE of each stay.
        least = let(ordered, lambda s: F.filter(
            s, lambda x, i: (i < TUPLE) | (bucket(F.get(s, i - TUPLE)) != bucket(x))))

        def sketch(chosen: Column) -> Column:
            def one(b: Column) -> Column:
                places = F.sort_array(F.transform(F.filter(chosen, lambda x: bucket(x) == b), at))
                return let(places, lambda p: F.when(F.size(p) == 0, F.lit(EMPTY)).otherwise(
                    F.right(F.lpad(F.hex(F.xxhash64(F.transform(p, lambda i: F.get(hashes, i)))), 16, "0"), F.lit(DIGITS))))
            return F.array_join(F.transform(F.sequence(F.lit(0), F.lit((1 << BUCKET_BITS) - 1)), one), "")

        return let(least, sketch)

    return let(let(text_or_empty(text), lambda t: let(tokens(t), kmers)), tuples)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal buckets among those that either fingerprint fills, from 0 to 1; 1 if
    neither fills any."""
    starts = F.sequence(F.lit(1), F.lit((DIGITS << BUCKET_BITS) - DIGITS + 1), F.lit(DIGITS))
    pairs = F.transform(starts, lambda i: F.struct(F.substring(a, i, DIGITS).alias("a"), F.substring(b, i, DIGITS).alias("b")))
    return let(F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY)), lambda p: F.when(
        F.size(p) == 0, F.lit(1.0)).otherwise(F.size(F.filter(p, lambda x: x["a"] == x["b"])) / F.size(p)))


def range_starts(keys: DataFrame, ranges: int) -> list:
    """The smallest key of each of up to ``ranges`` even ranges, in order; one row per range
    reaches the driver. ``keys`` has one struct column, ``key``."""
    dealt = keys.repartitionByRange(ranges, "key").groupBy(F.spark_partition_id().alias("part"))
    return [row["key"] for row in dealt.agg(F.min("key").alias("key")).orderBy("part").collect()]


def range_of(key: Column, bounds: Column, ranges: int) -> Column:
    """The last range that starts at or before ``key``, found by halving."""
    halves = [1 << b for b in reversed(range(ranges.bit_length()))]
    return F.aggregate(F.array(*map(F.lit, halves)), F.lit(0), lambda n, step: F.when(
        F.coalesce(F.get(bounds, n + step - 1) <= key, F.lit(False)), n + step).otherwise(n)) - 1


def with_next(rows: DataFrame, order: list[str], starts: list) -> DataFrame:
    """Prepare windows over ``rows`` in which each row is followed by the next one of the table.

    ``rows`` is dealt by ranges of ``order``. The first row of each range also goes to the range
    before it, as a ``guest``, and the first of all to the last range.
    """
    key = F.struct(*order)
    schema = rows.select(key.alias("key")).schema["key"].dataType.simpleString()
    bounds = F.array(*[F.struct(*map(F.lit, s)) for s in starts]).cast(f"array<{schema}>")
    at = let(range_of(key, bounds, len(starts)), lambda r: F.struct(r.alias("range"), F.when(
        key == F.get(bounds, r), (r - 1 + len(starts)) % len(starts)).alias("before")))
    placed = rows.withColumn("_at", at)
    both = F.filter(F.array(F.struct(F.col("_at.range").alias("range"), F.lit(False).alias("guest")),
                            F.struct(F.col("_at.before").alias("range"), F.lit(True).alias("guest"))),
                    lambda x: x["range"].isNotNull())
    return placed.select(*rows.columns, F.explode(both).alias("_to")).select(*rows.columns, "_to.range", "_to.guest")


def edit_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited form of it, and compare with that and the next text.

    The edited text has its last quarter (rounded down) replaced by as many code points from the
    start of the next document, or by all of it if it is shorter. Documents follow one another by
    id, NULL first; rows with equal ids by a hash of their texts; after the last comes the first.
    A single document follows itself, and an empty table gives no rows.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.md5(text).alias("text_key"), text.alias("text"))
    order = ["doc_id", "text_key"]
    starts = range_starts(rows.select(F.struct(*order).alias("key")), 4 * shuffle_partitions(docs.sparkSession))
    rows = with_next(rows, order, starts) if starts else rows.withColumns({"range": F.lit(0), "guest": F.lit(False)})
    follow = Window.partitionBy("range").orderBy("guest", *order)
    n, lent = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - lent), F.substring(F.lead("text").over(follow), F.lit(1), lent))
    rows = rows.withColumn("edited", edited)
    prints = rows.select("doc_id", "text_key", "range", "guest", n.cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("fingerprint"),
                         F.when(~F.col("guest"), fingerprint(F.col("edited"))).alias("edited_fingerprint"))
    prints = prints.withColumn("_next", F.lead("fingerprint").over(follow)).where(~F.col("guest"))
    return prints.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"))
