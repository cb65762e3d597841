"""The labelled training dataset, its cleaning and its train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import bound, finite_or_null, ratio
from tidemark.operators.indicators import add_indicators, complete_rows
from tidemark.operators.ranking import global_positions
from tidemark.schemas import FEATURES, LABELS, META_COLUMNS, RETURN_BOUND

# Share of the cleaned rows, in listing and date order, that models learn from.
TRAIN_FRACTION = 0.8

DATASET_COLUMNS = (["code", "date"] + META_COLUMNS + ["close", "volume"] + FEATURES + LABELS)


def labelled_dataset(bars: DataFrame, universe: DataFrame,
                     features: list[str] = FEATURES) -> DataFrame:
    """Complete feature rows of listed securities with next-day labels.

    Labels come from the unfiltered bars (one window pass computes both);
    rows without a label (a security's last bar) drop. The universe is
    bounded by the four-digit code space and is broadcast.
    """
    panel = add_indicators(bars, with_labels=True)
    rows = complete_rows(panel, features).where(F.col("target_return").isNotNull())
    meta = F.broadcast(universe.select("code", *META_COLUMNS))
    return rows.join(meta, "code").select(*DATASET_COLUMNS)


class FeatureResolutionError(ValueError):
    """The dataset lacks what model training needs."""


def resolve_active_features(columns: list[str], configured: list[str] = FEATURES,
                            min_features: int = 5) -> tuple[list[str], list[str]]:
    """Configured features present in ``columns`` (in configured order) and
    the skipped ones. Fails with fewer than ``min_features`` active, or when
    close or a label column is missing."""
    active = [c for c in configured if c in columns]
    missing = [c for c in configured if c not in columns]
    lacking = [c for c in ["close"] + LABELS if c not in columns]
    if lacking:
        raise FeatureResolutionError(f"dataset lacks required columns: {lacking}")
    if len(active) < min_features:
        raise FeatureResolutionError(
            f"only {len(active)} configured features present; at least {min_features} needed")
    return active, missing


def active_features_frame(spark: SparkSession, columns: list[str]) -> DataFrame:
    active, missing = resolve_active_features(columns)
    schema = T.StructType([T.StructField("active_features", T.ArrayType(T.StringType())),
                           T.StructField("missing_features_skipped", T.ArrayType(T.StringType()))])
    return spark.createDataFrame([(active, missing)], schema)


def _finite(dataset: DataFrame, name: str) -> Column:
    """A column with non-finite numbers as null."""
    floating = isinstance(dataset.schema[name].dataType, (T.DoubleType, T.FloatType))
    return finite_or_null(F.col(name)) if floating else F.col(name)


def is_usable(dataset: DataFrame, active: list[str]) -> Column:
    """Whether a row has finite active features, labels and close."""
    cond = F.lit(True)
    for c in dict.fromkeys(active + LABELS + ["close"]):
        cond = cond & _finite(dataset, c).isNotNull()
    return cond


def clean_dataset(dataset: DataFrame, active: list[str]) -> DataFrame:
    """Non-finite values to null, rows missing an active feature, a label or
    the close dropped, and the return label bounded again."""
    cleaned = dataset.select(*[_finite(dataset, c).alias(c) for c in dataset.columns])
    return (cleaned.where(is_usable(cleaned, active))
            .withColumn("target_return", bound(F.col("target_return"), RETURN_BOUND)))


def _require_both_sides(split: DataFrame, sides: DataFrame, says: str) -> DataFrame:
    """``split``, failing when it runs if ``sides`` (one row: train, test) has a 0.

    The check is a branch without rows of its own. It runs even if ``split``
    has no rows, or if only their number is asked for.
    """
    failing = sides.where(F.when((F.col("train") < 1) | (F.col("test") < 1),
                                 F.raise_error(F.lit(says)).cast("boolean")).otherwise(F.lit(False)))
    return split.unionByName(failing.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in split.schema]))


def with_position_split(clean: DataFrame, train_fraction: float = TRAIN_FRACTION,
                        only: str | None = None) -> DataFrame:
    """``clean`` plus its position in (ordinal, date) order and its split.

    Positions are numbered per security in parallel and offset by the row
    counts of the securities before it (a small table, one row per
    security, which also yields the total), so no global window is needed.
    The first floor(0.8 n) rows train, the rest test. The plan stays lazy: a
    split that leaves a side empty fails when it runs. To read one side, name it
    in ``only``: a later filter on the split would filter that check away.
    """
    numbered = global_positions(clean, "ordinal", F.col("ordinal"), [F.col("date")],
                                total="_total")
    cut = F.floor(F.col("_total") * F.lit(train_fraction))
    split = numbered.withColumn("split", F.when(F.col("position") <= cut, F.lit("train"))
                                .otherwise(F.lit("test"))).drop("_total")
    if only:
        split = split.where(F.col("split") == only)
    sides = clean.agg(F.count(F.lit(1)).alias("n")).select(
        F.floor(F.col("n") * F.lit(train_fraction)).alias("train"),
        (F.col("n") - F.floor(F.col("n") * F.lit(train_fraction))).alias("test"))
    return _require_both_sides(split, sides, "split leaves a side empty")


def split_by_position(clean: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """80/20 split by position in (ordinal, date) order: code, date,
    position, split."""
    return with_position_split(clean, train_fraction).select("code", "date", "position", "split")


def with_date_split(clean: DataFrame, cutoff) -> DataFrame:
    """``clean`` plus a split at ``cutoff``: earlier dates train. A split that
    leaves a side empty fails when it runs."""
    is_train = F.col("date") < F.lit(cutoff).cast("date")
    split = clean.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))
    sides = clean.agg(F.count_if(is_train).alias("train"),
                      (F.count(F.lit(1)) - F.count_if(is_train)).alias("test"))
    return _require_both_sides(split, sides, f"cut-off {cutoff} leaves a side empty")


def split_by_date(clean: DataFrame, cutoff) -> DataFrame:
    """Split at a cut-off date: code, date, split."""
    return with_date_split(clean, cutoff).select("code", "date", "split")


def forward_returns(dataset: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Unbounded return to the security's next remaining dataset row.

    Computed after filtering, so the next row can skip dropped dates. Rows
    without a next row drop. ``carry`` names extra columns to keep.
    """
    w = Window.partitionBy("code").orderBy("date")
    nxt = dataset.select("code", "date", "close", *carry,
                         F.lead("date", 1).over(w).alias("next_date"),
                         F.lead("close", 1).over(w).alias("next_close"))
    return (nxt.where(F.col("next_date").isNotNull())
            .withColumn("fwd_return", ratio(F.col("next_close"), F.col("close")) - 1))
