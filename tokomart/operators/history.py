"""Type-2 history: one row per version of a key, valid over [valid_from, valid_to).

A run compares the source with the open versions on the tracked columns,
NULL-safely. A changed key has its open version closed at ``as_of`` and a new
one opened there; a new key opens a version; an unchanged key, or one missing
from the source, is left as it is. Columns that are carried but not tracked
keep the value first captured.

Keys that occur more than once in a run's source are set aside for that run,
so the history never holds two open versions of one key. Everything is one
full outer join on the key plus a union: closed versions pass through
untouched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMER_KEY = "customer_id"
CUSTOMER_TRACKED = ("first_name", "last_name", "username", "email", "gender", "birth_date",
                    "home_country", "home_location")
CUSTOMER_CARRIED = ("first_join_date",)
CUSTOMER_HISTORY_COLUMNS = ("customer_id", "first_name", "last_name", "username", "email",
                            "gender", "birth_date", "home_location", "home_country",
                            "first_join_date")

PRODUCT_KEY = "product_id"
PRODUCT_TRACKED = ("master_category", "sub_category", "article_type", "gender", "base_colour",
                   "season", "usage", "product_display_name", "year_of_production")
PRODUCT_CARRIED: tuple[str, ...] = ()
PRODUCT_HISTORY_COLUMNS = ("product_id",) + PRODUCT_TRACKED


@dataclass
class HistoryRun:
    """The history after a run, and the keys set aside from its source."""

    history: DataFrame
    set_aside: DataFrame


def _ts(value: dt.datetime | str):
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def single_keys(source: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a source into rows whose key occurs once and the repeated keys.

    NULL keys are dropped. Rows per key are counted with map-side partial
    aggregation, so a key repeated many times is summed before any shuffle;
    the rows are then kept by a semi join, which adaptive execution can split
    if one key is large.
    """
    keyed = source.filter(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    once = keyed.join(counts.filter(F.col("rows") == 1).select(key), key, "left_semi")
    repeated = counts.filter(F.col("rows") > 1)
    return once, repeated


def _empty_history(source: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    fields = [source.schema[c] for c in columns]
    schema = T.StructType(fields + [T.StructField("valid_from", T.TimestampNTZType()),
                                    T.StructField("valid_to", T.TimestampNTZType())])
    return source.sparkSession.createDataFrame([], schema)


def advance(history: DataFrame | None, source: DataFrame, key: str,
            tracked: tuple[str, ...], carried: tuple[str, ...],
            as_of: dt.datetime | str) -> HistoryRun:
    """One snapshot run of ``source`` at ``as_of`` against ``history``.

    ``history`` is None (or empty) for the first run. A change whose
    ``as_of`` is not later than the open version's start fails the run, since
    both versions would share a start and so a hashed key.
    """
    columns = (key,) + tuple(tracked) + tuple(carried)
    once, repeated = single_keys(source.select(*columns), key)
    if history is None:
        history = _empty_history(source, columns)
    history = history.select(*columns, "valid_from", "valid_to")
    at = _ts(as_of)

    open_ = history.filter(F.col("valid_to").isNull())
    closed = history.filter(F.col("valid_to").isNotNull())

    o = open_.select(*[F.col(c).alias(f"o_{c}") for c in columns + ("valid_from",)])
    s = once.select(*[F.col(c).alias(f"s_{c}") for c in columns])
    # Both sides are whole rows and grow with the registry, so neither is ever broadcast.
    joined = o.join(s.hint("merge"), o[f"o_{key}"] == s[f"s_{key}"], "full_outer")

    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"s_{c}"))
    has_old = F.col(f"o_{key}").isNotNull()
    has_new = F.col(f"s_{key}").isNotNull()
    changed = has_old & has_new & ~same
    too_early = changed & (F.col("o_valid_from") >= at)

    guarded = joined.withColumn(
        "_changed",
        F.when(too_early, F.raise_error(F.lit("history change at an as_of not after the open version"))
               ).otherwise(changed))

    kept_old = guarded.filter(has_old).select(
        *[F.col(f"o_{c}").alias(c) for c in columns],
        F.col("o_valid_from").alias("valid_from"),
        F.when(F.col("_changed"), at).otherwise(F.lit(None).cast("timestamp_ntz")).alias("valid_to"),
    )
    opened = guarded.filter(has_new & (~has_old | F.col("_changed"))).select(
        *[F.col(f"s_{c}").alias(c) for c in columns],
        at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return HistoryRun(history=closed.unionByName(kept_old).unionByName(opened),
                      set_aside=repeated)


def customer_history(history: DataFrame | None, customer_ods: DataFrame,
                     as_of: dt.datetime | str) -> HistoryRun:
    """customer_snapshot: tracks names, email, gender, birth date and place."""
    run = advance(history, customer_ods, CUSTOMER_KEY, CUSTOMER_TRACKED, CUSTOMER_CARRIED, as_of)
    return HistoryRun(run.history.select(*CUSTOMER_HISTORY_COLUMNS, "valid_from", "valid_to"),
                      run.set_aside)


def product_history(history: DataFrame | None, product_ods: DataFrame,
                    as_of: dt.datetime | str) -> HistoryRun:
    """product_snapshot: tracks all nine product attributes."""
    run = advance(history, product_ods, PRODUCT_KEY, PRODUCT_TRACKED, PRODUCT_CARRIED, as_of)
    return HistoryRun(run.history.select(*PRODUCT_HISTORY_COLUMNS, "valid_from", "valid_to"),
                      run.set_aside)


def as_of_versions(history: DataFrame, at: dt.datetime | str,
                   open_end: str = "9999-12-31 00:00:00") -> DataFrame:
    """The version of each key valid at ``at``: valid_from <= at < valid_to."""
    t = _ts(at)
    end = F.coalesce(F.col("valid_to"), F.lit(open_end).cast("timestamp_ntz"))
    return history.filter((F.col("valid_from") <= t) & (t < end))


def change_log(history: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """One row per tracked column that differs between consecutive versions.

    Versions of a key are ordered by valid_from in a window partitioned by the
    key; the tracked columns are then unpivoted into (column, old, new).
    """
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy("valid_from")
    prev = history.select(
        key, "valid_from",
        *[_as_text(F.lag(c).over(w), history.schema[c].dataType).alias(f"old_{c}") for c in tracked],
        *[_as_text(F.col(c), history.schema[c].dataType).alias(f"new_{c}") for c in tracked],
        F.lag("valid_from").over(w).alias("_prev_from"),
    ).filter(F.col("_prev_from").isNotNull())
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("old_value"),
                 F.col(f"new_{c}").alias("new_value")) for c in tracked]))
    return prev.select(F.col(key), F.col("valid_from").alias("changed_at"), pairs.alias("p")) \
        .filter(~F.col("p.old_value").eqNullSafe(F.col("p.new_value"))) \
        .select(key, "changed_at", "p.column_name", "p.old_value", "p.new_value")


def _as_text(c, dtype):
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")
