"""Personal data in texts: plain patterns, and more found by bootstrapping from their contexts.

Plain patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. These are the seeds. The words around them form lexical patterns such as
"call me at _". Spark keeps a graph of patterns and the identifiers seen in them, over
the whole corpus, and scores it in turns: a pattern is trusted as far as its
identifiers are known to be personal, an identifier as far as its patterns are
trusted. Identifiers that no plain pattern matches, but that stand in
trusted patterns, are reported too, under the kind that their patterns mostly hold.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.spans import Span, joined, sha256
from shelfmark.session import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# What may be an identifier that the plain patterns miss: seven digits or more, or an address with its signs spelled out.
NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?![0-9A-Za-z])")
SPELLED = re.compile(r"[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,64}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,64}){1,4}")
CONTEXT_CHARACTERS = 80


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        free = domain.end() if domain else sign + 1
        if domain:
            yield "email", start, free
        sign = text.find("@", free)


def plain_personal(text: str) -> list[Span]:
    """Matches of the four plain patterns, leftmost and non-overlapping within each kind; failing ones are not retried."""
    found = list(_emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a place, and the words on both sides of it; digits read as 0."""
    word = lambda w: re.sub(r"[0-9]", "0", w.strip(".,;:!?\"'()[]").lower())
    before = [word(w) for w in text[max(0, start - CONTEXT_CHARACTERS) : start].split()[-2:]]
    after = [word(w) for w in text[end : end + CONTEXT_CHARACTERS].split()[:1]]
    return [p for p, full in ((" ".join([*before, "_"]), len(before) == 2), (" ".join([*before[-1:], "_", *after]), before and after)) if full]


def _occurrences(text: str, plain: list[Span]) -> list[dict]:
    """All identifiers of a text with their patterns; ``kind`` is null for those that no plain pattern matches."""
    places = list(plain)
    starts = sorted(a for _, a, _ in plain)
    reach = list(accumulate((b for _, _, b in sorted(plain, key=lambda s: s[1])), max))  # the farthest end so far
    other = list(SPELLED.finditer(text)) if "at]" in text or "at)" in text else []
    for m in [*other, *(NUMBER.finditer(text) if DIGIT.search(text) else ())]:
        begun = bisect_left(starts, m.end())
        if not begun or reach[begun - 1] <= m.start():
            places.append((None, *m.span()))
    return [
        {"kind": k, "start": a, "end": b, "instance": re.sub(r"[\x20().-]", "", text[a:b]).lower(), "patterns": _patterns(text, a, b)}
        for k, a, b in places
    ]


_FOUND = "array<struct<kind: string, start: long, end: long, instance: string, patterns: array<string>>>"
_FOUND_ARROW = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("instance", pa.string()), ("patterns", pa.list_(pa.string()))]
    )
)


def _scan(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            plain = [plain_personal(t) for t in texts]
            listed = [joined(s, KINDS) for s in plain]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    *(pa.array([sum(s[0] == k for s in spans) for spans in plain], pa.int64()) for k in KINDS),
                    pa.array([sha256(s) for s in listed], pa.string()),
                    pa.array(listed, pa.string()),
                    pa.array([_occurrences(t, s) for t, s in zip(texts, plain, strict=True)], _FOUND_ARROW),
                ],
                names=["doc_id", "text_key", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "found"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, f"doc_id {id_type}, text_key long, {counts}, base_sha256 string, base string, found {_FOUND}"
    )


def score_patterns(seen: DataFrame, rounds: int = 3, least_support: int = 3) -> tuple[DataFrame, DataFrame]:
    """Score the graph of patterns and instances; returns (pattern, kind, trust) and (instance, score).

    ``seen`` has a row (pattern, instance, kind) for each identifier in a pattern, with a null kind for those yet
    unknown. Seeds keep the score 1. A pattern's trust is the mean score of its distinct
    instances, one unknown instance added; patterns with fewer than
    ``least_support`` seeds in them have none. An unknown instance has the score of its patterns taken as
    independent evidence.
    """
    edges = seen.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")).checkpoint()
    scores = edges.groupBy("instance").agg(F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)).alias("score"))
    for _ in range(rounds):
        patterns = (
            edges.join(scores, "instance")
            .groupBy("pattern")
            .agg(
                (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"),
                F.count("kind").alias("support"),
                F.mode("kind", True).alias("kind"),
            )
            .filter(F.col("support") >= least_support)
            .select("pattern", "kind", "trust")
            .checkpoint()
        )
        scores = (
            edges.join(patterns.select("pattern", "trust"), "pattern", "left")
            .groupBy("instance")
            .agg(
                F.when(F.max("kind").isNotNull(), 1.0)
                .otherwise(1.0 - F.exp(F.sum(F.log(1.0 - F.coalesce("trust", F.lit(0.0))))))
                .alias("score")
            )
            .checkpoint()
        )
    return patterns, scores


def find_personal_data(docs: DataFrame, trusted: float = 0.75) -> DataFrame:
    """One row per input row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_discovered.

    The counts and ``base_sha256`` (SHA-256 of the list of spans) cover the plain patterns; ``spans`` also
    lists the ``n_discovered`` identifiers that stand in a pattern trusted at ``trusted`` or more. Spans read
    kind:start:end. A null text counts as empty and has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scanned = _scan(docs).checkpoint()
    found = scanned.select("doc_id", "text_key", F.explode("found").alias("f")).select("doc_id", "text_key", "f.*")
    in_patterns = found.withColumn("pattern", F.explode("patterns"))
    patterns, _ = score_patterns(in_patterns.select("pattern", "instance", "kind"))
    new = (
        in_patterns.filter(F.col("kind").isNull())
        .drop("kind")
        .join(patterns.filter(F.col("trust") >= trusted), "pattern")
        .groupBy("doc_id", "text_key", "start", "end")
        .agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("new"))
        .select(F.col("doc_id").alias("n_id"), F.col("text_key").alias("n_key"), "new")
    )
    place = F.create_map(*(F.lit(x) for kind in enumerate(KINDS) for x in reversed(kind)))
    base = F.transform(
        F.filter("found", lambda f: f["kind"].isNotNull()), lambda f: F.struct(f["start"], f["kind"], f["end"])
    )
    ordered = F.array_sort(
        F.transform(F.concat(base, F.col("new")), lambda s: F.struct(s["start"], place[s["kind"]].alias("place"), s["end"], s["kind"]))
    )
    written = F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    same = F.col("doc_id").eqNullSafe(F.col("n_id")) & F.col("text_key").eqNullSafe(F.col("n_key"))
    return scanned.join(new, same, "left").select(
        "doc_id",
        *(f"n_{k}" for k in KINDS),
        "base_sha256",
        F.when(F.col("new").isNull(), F.col("base")).otherwise(written).alias("spans"),
        F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_discovered"),
    )
