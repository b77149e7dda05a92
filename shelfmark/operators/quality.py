"""Line-level data-quality checks and their summaries.

Every check maps lines (one per ``row_id``, nothing dropped, dates parsed) to
findings ``(issue, row_id, value, should_be, context)``. Checks that depend
only on the line itself are plain filters inside one scan; the two checks
that compare a line with others (a product id with several names, a city name
in several states) first aggregate per key - one small row per product or
city - and join that back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import iso_date_text

FINDING_COLUMNS = ["issue", "row_id", "value", "should_be", "context"]

NBSP = "\u00a0"  # the non-breaking space, U+00A0

# Expected order-id prefix per country; countries not listed are not judged.
DEFAULT_COUNTRY_PREFIXES = {"United States": "US"}


def _finding(issue: str, value: Column, should_be: Column, context: Column) -> list[Column]:
    return [
        F.lit(issue).alias("issue"),
        F.col("row_id").cast("long").alias("row_id"),
        value.cast("string").alias("value"),
        should_be.cast("string").alias("should_be"),
        context.cast("string").alias("context"),
    ]


def _city_state() -> Column:
    return F.concat(F.col("city"), F.lit(", "), F.col("state"))


# A single-line check: (condition, value, should_be, context) as Columns.
CheckSpec = tuple[Column, Column, Column, Column]


def zip_leading_zero_spec() -> CheckSpec:
    code = F.col("postal_code")
    return code.isNotNull() & (F.length(code) < 5), code, F.lpad(code, 5, "0"), _city_state()


def nbsp_spec() -> CheckSpec:
    name = F.col("product_name")
    return name.contains(NBSP), name, F.translate(name, NBSP, " "), F.col("product_id")


def id_case_spec() -> CheckSpec:
    cid = F.col("customer_id")
    return cid != F.upper(cid), cid, F.upper(cid), F.col("customer_name")


def same_day_late_spec(mode: str = "Same Day") -> CheckSpec:
    late = (F.col("ship_mode") == F.lit(mode)) & (F.col("ship_date") > F.col("order_date"))
    return late, iso_date_text("ship_date"), iso_date_text("order_date"), F.col("order_id")


def double_space_spec() -> CheckSpec:
    name = F.col("product_name")
    return name.contains("  "), name, F.regexp_replace(name, " {2,}", " "), F.col("product_id")


def missing_postal_spec() -> CheckSpec:
    return F.col("postal_code").isNull(), F.lit(""), F.lit(""), _city_state()


def tiny_sale_spec(floor: float = 1.00) -> CheckSpec:
    sales = F.col("sales")
    return (
        sales.isNotNull() & (sales < F.lit(floor)),
        sales.cast("decimal(18,4)"),
        F.lit(f">= {floor:.2f}"),
        F.col("product_id"),
    )


# Checks that need only the line itself, by issue name.
LINE_CHECKS = {
    "zip_leading_zero": zip_leading_zero_spec,
    "nbsp": nbsp_spec,
    "id_case": id_case_spec,
    "same_day_late": same_day_late_spec,
    "double_space": double_space_spec,
    "missing_postal": missing_postal_spec,
    "tiny_sale": tiny_sale_spec,
}


def _run_check(lines: DataFrame, issue: str, spec: CheckSpec) -> DataFrame:
    cond, value, should, ctx = spec
    return lines.where(cond).select(*_finding(issue, value, should, ctx))


def dq_zip_leading_zero(lines: DataFrame) -> DataFrame:
    return _run_check(lines, "zip_leading_zero", zip_leading_zero_spec())


def dq_nbsp(lines: DataFrame) -> DataFrame:
    return _run_check(lines, "nbsp", nbsp_spec())


def dq_id_case(lines: DataFrame) -> DataFrame:
    return _run_check(lines, "id_case", id_case_spec())


def dq_same_day_late(lines: DataFrame, mode: str = "Same Day") -> DataFrame:
    return _run_check(lines, "same_day_late", same_day_late_spec(mode))


def dq_double_space(lines: DataFrame) -> DataFrame:
    return _run_check(lines, "double_space", double_space_spec())


def dq_missing_postal(lines: DataFrame) -> DataFrame:
    return _run_check(lines, "missing_postal", missing_postal_spec())


def dq_tiny_sale(lines: DataFrame, floor: float = 1.00) -> DataFrame:
    return _run_check(lines, "tiny_sale", tiny_sale_spec(floor))


def dq_product_name_conflict(lines: DataFrame) -> DataFrame:
    names = (
        lines.groupBy("product_id")
        .agg(F.countDistinct("product_name").alias("_names"), F.min("product_name").alias("_first"))
        .where(F.col("_names") >= 2)
    )
    return lines.join(names, "product_id").select(
        *_finding("product_name_conflict", F.col("product_name"), F.col("_first"), F.col("product_id"))
    )


def dq_ambiguous_city(lines: DataFrame) -> DataFrame:
    states = (
        lines.where(F.col("state").isNotNull())
        .groupBy("city")
        .agg(F.sort_array(F.collect_set("state")).alias("_states"))
        .where(F.size("_states") >= 2)
    )
    return lines.join(states, "city").select(
        *_finding("ambiguous_city", F.col("city"), _city_state(), F.array_join("_states", ", "))
    )


def dq_order_prefix(lines: DataFrame, prefixes: dict[str, str] | None = None) -> DataFrame:
    """One summary row counting lines whose order-id prefix differs from the country's."""
    lookup = prefixes or DEFAULT_COUNTRY_PREFIXES
    expected = None
    for country, prefix in lookup.items():
        cond = F.col("country") == F.lit(country)
        expected = F.when(cond, F.lit(prefix)) if expected is None else expected.when(cond, F.lit(prefix))
    prefix_col = F.substring_index(F.col("order_id"), "-", 1)
    bad = lines.select(expected.alias("_expected"), prefix_col.alias("_prefix")).where(
        F.col("_expected").isNotNull() & (F.col("_prefix") != F.col("_expected"))
    )
    summary = bad.agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.sort_array(F.collect_set("_expected")), ", ").alias("_should"),
        F.array_join(F.sort_array(F.collect_set("_prefix")), ", ").alias("_wrong"),
    )
    return summary.where(F.col("_n") > 0).select(
        F.lit("order_prefix").alias("issue"),
        F.lit(None).cast("long").alias("row_id"),
        F.col("_n").cast("string").alias("value"),
        F.col("_should").alias("should_be"),
        F.col("_wrong").alias("context"),
    )


def line_findings(lines: DataFrame, checks: dict | None = None) -> DataFrame:
    """Findings of the checks that need only the line itself, in one pass.

    Each line is tested against all predicates at once and expanded into one
    row per failed check, so the lines are scanned once. ``received_at`` is
    kept for arrival-time rollups.
    """
    specs = checks or {name: make() for name, make in LINE_CHECKS.items()}
    found = F.array_compact(
        F.array(
            *[
                F.when(
                    F.coalesce(cond, F.lit(False)),
                    F.struct(
                        F.lit(name).alias("issue"),
                        value.cast("string").alias("value"),
                        should.cast("string").alias("should_be"),
                        ctx.cast("string").alias("context"),
                    ),
                )
                for name, (cond, value, should, ctx) in specs.items()
            ]
        )
    )
    return lines.select("row_id", "received_at", F.explode(found).alias("_f")).select(
        "_f.issue", F.col("row_id").cast("long"), "_f.value", "_f.should_be", "_f.context", "received_at"
    )


def all_findings(lines: DataFrame) -> DataFrame:
    """The union of all ten checks."""
    parts = [
        line_findings(lines).select(*FINDING_COLUMNS),
        dq_product_name_conflict(lines),
        dq_ambiguous_city(lines),
        dq_order_prefix(lines),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issue_summary(findings: DataFrame, examples: int = 3) -> DataFrame:
    """Findings per issue with the smallest row ids as examples.

    The examples are a per-issue top-n window, which Spark trims inside each
    task before the shuffle, so an issue with millions of findings never
    gathers them in one place.
    """
    counts = findings.groupBy("issue").agg(F.count(F.lit(1)).alias("findings"))
    w = Window.partitionBy("issue").orderBy(F.asc("row_id"))
    firsts = (
        findings.where(F.col("row_id").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= examples)
        .groupBy("issue")
        .agg(F.sort_array(F.collect_list("row_id")).alias("example_row_ids"))
    )
    return counts.join(firsts, "issue", "left").select(
        "issue",
        "findings",
        F.coalesce(F.col("example_row_ids"), F.array().cast("array<bigint>")).alias("example_row_ids"),
    )


def short_postal_codes(lines: DataFrame) -> DataFrame:
    """All-digit postal codes below 10000 with their order counts and padded form."""
    code = F.col("postal_code")
    short = lines.where(code.rlike(r"\A0*[0-9]{1,4}\z"))  # however many zeros lead
    return short.groupBy("postal_code").agg(F.countDistinct("order_id").alias("orders")).select(
        "postal_code", "orders", F.when(F.length("postal_code") < 5, F.lpad("postal_code", 5, "0")).otherwise(F.col("postal_code")).alias("padded")
    )


def duplicate_product_ids(lines: DataFrame) -> DataFrame:
    """Product ids carrying two or more exact names, with the names joined by ' | '."""
    names = lines.where(F.col("product_name").isNotNull()).select("product_id", "product_name").distinct()
    return (
        names.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("product_name")).alias("_n"))
        .where(F.col("variants") >= 2)
        .select("product_id", "variants", F.array_join("_n", " | ").alias("names"))
    )
