"""Population, labels, time windows and the base table.

Every rule here is a row-wise predicate, so all of them run as filters before
the one shuffle the stage needs: removing repeated account rows. Repeats of an
id are exact copies, which makes filtering before de-duplication equivalent to
filtering after it, and much cheaper.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import key_of, month_key, parse_month
from ..functions.features import finite
from ..schema import ALLOWED_COLUMNS, BAD_STATUSES, GOOD_STATUSES, NUMERIC_COLUMNS, OLD_POLICY_PREFIX


@dataclass(frozen=True)
class Windows:
    """Inclusive issue-month windows of the development, out-of-time and monitoring samples."""

    dev: tuple[dt.date, dt.date] = (dt.date(2013, 1, 1), dt.date(2014, 12, 1))
    oot: tuple[dt.date, dt.date] = (dt.date(2015, 1, 1), dt.date(2015, 12, 1))
    monitor: tuple[dt.date, dt.date] = (dt.date(2016, 1, 1), dt.date(2017, 12, 1))
    term: str = "36 months"


DEFAULT_WINDOWS = Windows()


def _between(c, window):
    return c.between(F.lit(window[0]), F.lit(window[1]))


def _cleaned(columns: list[str]) -> list[Column]:
    """The columns with ``term`` trimmed and NaN cleared from numbers."""
    clean = lambda c: F.trim(c) if c == "term" else finite(F.col(c)) if c in NUMERIC_COLUMNS else F.col(c)
    return [clean(c).alias(c) for c in columns]


def normalize(df: DataFrame) -> DataFrame:
    """Add ``issue_date``, ``vintage`` and ``issue_ok``; trim ``term``; clear NaN in numbers."""
    issue = parse_month(F.col("issue_d"))
    return df.select(
        *_cleaned(df.columns),
        issue.alias("issue_date"),
        issue.alias("vintage"),
        issue.isNotNull().alias("issue_ok"),
    )


def passes_credit_policy(status="loan_status"):
    """True unless the status carries the old-policy prefix; a NULL status passes."""
    return ~F.coalesce(F.col(status).startswith(OLD_POLICY_PREFIX), F.lit(False))


def passes_term(windows: Windows = DEFAULT_WINDOWS, term="term"):
    """Trimmed term equals the modelled term; NULL fails."""
    return F.coalesce(F.trim(F.col(term)) == windows.term, F.lit(False))


def population_filter(df: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Drop old-policy accounts and keep the modelled term."""
    return df.filter(passes_credit_policy() & passes_term(windows))


def target_column(status="loan_status"):
    """1 for bad statuses, 0 for good, NULL for anything unresolved."""
    s = F.col(status)
    return F.when(s.isin(*BAD_STATUSES), F.lit(1)).when(s.isin(*GOOD_STATUSES), F.lit(0)).cast("int")


def label_target(df: DataFrame) -> DataFrame:
    """Resolved accounts only, with ``target``."""
    return df.withColumn("target", target_column()).filter(F.col("target").isNotNull())


def split_column(windows: Windows = DEFAULT_WINDOWS, vintage="vintage", status="loan_status"):
    """'dev' or 'oot' for resolved accounts in those windows, 'monitor' for the
    monitoring window whatever the status, else NULL (out of every sample)."""
    v = F.col(vintage)
    resolved = target_column(status).isNotNull()
    return (
        F.when(resolved & _between(v, windows.dev), F.lit("dev"))
        .when(resolved & _between(v, windows.oot), F.lit("oot"))
        .when(_between(v, windows.monitor), F.lit("monitor"))
    )


def vintage_split(df: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Labelled rows assigned to dev or oot; rows outside both windows are dropped."""
    v = F.col("vintage")
    split = F.when(_between(v, windows.dev), F.lit("dev")).when(_between(v, windows.oot), F.lit("oot"))
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def monitoring_population(df: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Rows of the monitoring window whatever their status, unlabelled."""
    return df.filter(_between(F.col("vintage"), windows.monitor)).select(
        "*", F.lit("monitor").alias("split"), F.lit(None).cast("int").alias("target")
    )


def window_label(key, resolved, windows: Windows = DEFAULT_WINDOWS):
    """'dev', 'oot' or 'monitor' from a month key and whether the account is
    resolved, as one literal-map lookup: the key is referenced once, so the
    month parse is not repeated when Catalyst inlines it into a filter."""
    entries: dict[int, str] = {}
    for label, (lo, hi) in (("monitor", windows.monitor), ("oot", windows.oot), ("dev", windows.dev)):
        for k in range(key_of(lo), key_of(hi) + 1):
            entries[2 * k + 1] = label
            if label == "monitor":
                entries[2 * k] = label
    table = F.create_map(*[x for k, v in sorted(entries.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(table, key * F.lit(2) + resolved.cast("int"))


def base_table(extract: DataFrame, windows: Windows = DEFAULT_WINDOWS, whole_rows: bool = False) -> DataFrame:
    """Labelled dev/oot rows plus unlabelled monitoring rows, one row per account.

    Input: account rows of the extract (trailers dropped). Output: the allow-listed
    columns (``term`` trimmed, NaN cleared) plus ``issue_date``, ``vintage``,
    ``split`` and ``target``.

    Repeats of an id are exact copies, so they can be removed in two equivalent
    ways. By id (the default), rows are numbered within their id, which carries them
    along as they are: Catalyst prunes every column a consumer does not read, and no
    column needs an aggregate of its own. With ``whole_rows``, only rows that are equal
    throughout count as repeats; that is slower.

    The issue month is parsed once, before the shuffle; dates are made from it after.
    """
    month = F.col("__month")
    rows = extract.filter(passes_credit_policy() & passes_term(windows)).withColumn("__month", month_key(F.col("issue_d")))
    rows = rows.withColumn("split", window_label(month, target_column().isNotNull(), windows)).filter(F.col("split").isNotNull())
    if whole_rows:
        rows = rows.select(*_cleaned(ALLOWED_COLUMNS), "__month", "split").distinct()
    else:
        nth = F.row_number().over(Window.partitionBy("id").orderBy("id"))
        rows = rows.withColumn("__nth", nth).filter(F.col("__nth") == 1).select(*_cleaned(ALLOWED_COLUMNS), "__month", "split")
    issue = F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    target = F.when(F.col("split").isin("dev", "oot"), target_column()).cast("int")
    return rows.select(*ALLOWED_COLUMNS, issue.alias("issue_date"), issue.alias("vintage"), "split", target.alias("target"))


WATERFALL_RULES = ["issue_date", "credit_policy", "term", "window"]


def exclusion_waterfall(extract: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Rows removed and remaining after each ordered rule, repeats counted once.

    Each account gets the number of the first rule it fails (0 if none); one
    narrow de-duplication and a count per rule follow; the remaining counts are
    running sums over those five count rows.
    """
    norm = normalize(extract.select("id", "issue_d", "loan_status", "term"))
    first_fail = (
        F.when(~F.col("issue_ok"), F.lit(1))
        .when(~passes_credit_policy(), F.lit(2))
        .when(~passes_term(windows), F.lit(3))
        .when(split_column(windows).isNull(), F.lit(4))
        .otherwise(F.lit(0))
    )
    per_account = norm.select("id", first_fail.alias("fail")).dropDuplicates(["id"])
    counts = per_account.groupBy("fail").agg(F.count(F.lit(1)).alias("n"))
    spark = extract.sparkSession
    # Step 5 stands for accounts that pass every rule; it is not reported.
    rules = spark.createDataFrame(
        [(i + 1, r) for i, r in enumerate(WATERFALL_RULES + ["kept"])], "step int, rule string"
    )
    counts = counts.select(F.when(F.col("fail") == 0, 5).otherwise(F.col("fail")).alias("fail"), "n")
    later = Window.orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    joined = rules.join(F.broadcast(counts), rules.step == counts.fail, "left").select(
        "step", "rule", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("removed")
    )
    return joined.select(
        "step",
        "rule",
        "removed",
        F.coalesce(F.sum("removed").over(later), F.lit(0)).cast("bigint").alias("remaining"),
    ).filter(F.col("step") <= len(WATERFALL_RULES))


def rate_profile(base: DataFrame, by: str) -> DataFrame:
    """Accounts, bads and bad rate per value of ``by``; the rate is over labelled rows."""
    return base.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.coalesce(F.sum(F.when(F.col("target") == 1, 1)), F.lit(0)).cast("bigint").alias("bads"),
        F.avg(F.col("target").cast("double")).alias("bad_rate"),
    )


def vintage_profile(base: DataFrame) -> DataFrame:
    return rate_profile(base.filter(F.col("split").isin("dev", "oot")), "vintage")


def split_profile(base: DataFrame) -> DataFrame:
    return rate_profile(base, "split")


def survivorship_check(base: DataFrame) -> DataFrame:
    """Per split: accounts, resolved accounts and the bad rate among the resolved.

    For the monitoring window this shows how a resolved-only filter would bias the
    apparent bad rate, since recent accounts resolve mostly when they go bad early.
    """
    status = F.col("loan_status")
    resolved = status.isin(*BAD_STATUSES, *GOOD_STATUSES)
    return base.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.count(F.when(resolved, 1)).cast("bigint").alias("resolved"),
        F.avg(F.when(resolved, status.isin(*BAD_STATUSES).cast("double"))).alias("apparent_bad_rate"),
    )


def hash_unit(key: str, salt: int):
    """A uniform number in [0, 1) fixed by the key and salt alone."""
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(salt)), F.lit(1_000_000)) / F.lit(1_000_000.0)


def stratified_split(
    dev: DataFrame,
    train_share: float = 0.70,
    salt: int = 16,
    labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Reproducible split of accounts by a salted hash of the id.

    Membership depends only on the id and salt, so it survives reordering,
    repartitioning and reruns; within each target class the share is a sum of
    independent draws and so stays within a few standard errors of the target
    share, with no window or sort over the class.
    """
    return dev.select(
        "*", F.when(hash_unit("id", salt) < F.lit(train_share), labels[0]).otherwise(labels[1]).alias("part")
    )


def validation_split(train: DataFrame, val_share: float = 0.15, salt: int = 17) -> DataFrame:
    """A stratified share of train as 'val', the rest as 'train_fit'."""
    return train.select(
        "*", F.when(hash_unit("id", salt) < F.lit(val_share), "val").otherwise("train_fit").alias("part")
    )
