"""License phrases and notices in texts, found by voting along diagonals.

The runs of k words of all texts are joined by hash to the same runs of
the license templates; a run that no template can have is dropped while its text is read. A match at word p of a text and word t of a template votes for the diagonal
p - t. An unbroken copy puts all its votes on one diagonal; a missing or
added word moves the rest to a neighbouring one, so diagonals close to each other are merged.
Short notices given several times in a row lie on close diagonals too. Such a span is too long for one copy and is cut
wherever the template starts over.
A span counts when its verified runs cover enough of the template.

Only matches are shuffled, so the work after the scan depends on how much license text there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.license_texts import NOTICES, PHRASES
from shelfmark.session import ensure_checkpoint_dir

# Letters and digits, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_RUN, NOTICE_RUN = 2, 4
NEAR_DIAGONALS = 8
LEAST_COVER = 0.75


def _words(text: Column) -> Column:
    """The words in lower case. The Kelvin sign is no K here, though its lower case is k."""
    return F.regexp_extract_all(F.lower(F.replace(text, F.lit("K"), F.lit("κ"))), F.lit(WORD), F.lit(0))


def _run_hash(words: Column, word: Column, i: Column, k: int) -> Column:
    """Hash of the k words from ``word`` at position i on. A run past the end of a text hashes with nulls and matches no template."""
    return F.xxhash64(F.lit(k), word, *(F.get(words, i + j) for j in range(1, k)))


def _runs(words: Column, k: int) -> Column:
    return F.transform(words, lambda word, i: _run_hash(words, word, i, k))


def _templates(spark: SparkSession) -> DataFrame:
    """One row per run of each template: label, base, k, length, at, run_hash, run_words."""
    rows = [(label, True, PHRASE_RUN, text) for label, text in PHRASES.items()]
    rows += [(label, False, NOTICE_RUN, text) for label, text in NOTICES.items()]
    table = spark.createDataFrame(rows, "label string, base boolean, k int, text string").select(
        "label", "base", "k", _words(F.col("text")).alias("words")
    )
    both = F.when(F.col("base"), _runs(F.col("words"), PHRASE_RUN)).otherwise(_runs(F.col("words"), NOTICE_RUN))
    return (
        table.select("*", F.size("words").alias("length"), F.posexplode(both).alias("at", "run_hash"))
        .filter(F.col("at") <= F.col("length") - F.col("k"))
        .select("label", "base", "k", "length", "at", "run_hash", F.slice("words", F.col("at") + 1, F.col("k")).alias("run_words"))
    )


def _scan(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_words and ``hits``: the runs of each text whose hash some template has, with their words.

    Texts are read once. Only a word that begins a run of a template is worth hashing with its successors.
    """
    known = _templates(docs.sparkSession).select("run_words", "run_hash").collect()  # some hundred rows, fixed in license_texts
    first_words, hashes = sorted({r.run_words[0] for r in known}), sorted({r.run_hash for r in known})
    run = lambda word, i, k: F.struct(i.alias("place"), F.lit(k).alias("k"), _run_hash(F.col("words"), word, i, k).alias("hash"))
    begun = F.transform("words", lambda word, i: F.when(word.isin(first_words), F.array(run(word, i, PHRASE_RUN), run(word, i, NOTICE_RUN))))
    hits = F.transform(
        F.filter(F.flatten(F.array_compact(begun)), lambda r: r["hash"].isin(hashes)),
        lambda r: F.struct(r["place"].alias("place"), r["k"].alias("k"), r["hash"].alias("hash"), F.slice("words", r["place"] + 1, r["k"]).alias("words")),
    )
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.coalesce("text", F.lit(""))).alias("words"))
    return words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))


def _spans(scan: DataFrame) -> DataFrame:
    """All license places: doc_id, text_key, label, base, start and end (words from 0, end exclusive), cover (0 to 1)."""
    runs = scan.select("doc_id", "text_key", F.explode("hits").alias("hit")).select("doc_id", "text_key", "hit.place", "hit.hash", "hit.words")
    templates = F.broadcast(_templates(scan.sparkSession))
    same = (F.col("hash") == F.col("run_hash")) & (F.col("words") == F.col("run_words"))
    votes = (
        runs.join(templates, same)
        .select("doc_id", "text_key", "label", "base", "k", "length", "at", "place")
        .distinct()  # rows given several times vote once
    )
    one = ["doc_id", "text_key", "label", "base", "k", "length"]
    diagonals = votes.groupBy(*one, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("place").alias("start"), (F.max("place") + F.max("k")).alias("end")
    )
    along = Window.partitionBy("doc_id", "text_key", "label").orderBy("diagonal")
    apart = F.col("base") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS)
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(along))
    whole = Window.partitionBy("doc_id", "text_key", "label", "span")
    in_text = whole.orderBy("start", "diagonal")
    too_long = F.max("end").over(whole) - F.min("start").over(whole) > F.col("length") * 2
    first = F.col("start") - F.col("diagonal")  # in the template
    merged = (
        spans.withColumn("again", F.coalesce(first <= F.lag(first).over(in_text), F.lit(False)).cast("int"))
        .withColumn("copy", F.when(too_long, F.sum("again").over(in_text)).otherwise(0))
        .groupBy(*one, "span", "copy")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.sum(F.col("votes") + F.col("k") - 1) / F.first("length")).alias("cover"),
        )
    )
    enough = F.when(F.col("base"), F.col("cover") >= 1.0).otherwise(
        (F.col("cover") >= LEAST_COVER) & (F.col("end") - F.col("start") <= F.col("length") * 2)
    )
    return merged.filter(enough).select(
        "doc_id", "text_key", "label", "base", "start", "end", F.least("cover", F.lit(1.0)).alias("cover")
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of the short phrases; ``first_word`` and
    ``last_word`` are their smallest and largest first words. ``base_labels`` names those phrases, ``labels`` also
    the longer notices; both are sorted and joined by commas. ``score`` is the largest part of a template
    that a span covers, 0 where there is none. A null text counts as empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    base, scan = F.col("base"), _scan(docs).checkpoint()
    summary = (
        _spans(scan)
        .groupBy("doc_id", "text_key")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("cover").alias("score"),
        )
        .withColumnsRenamed({"doc_id": "s_id", "text_key": "s_key"})
    )
    same = F.col("doc_id").eqNullSafe(F.col("s_id")) & (F.col("text_key") == F.col("s_key"))
    return scan.join(summary, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
