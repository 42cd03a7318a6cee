"""Sources for the sparse design and the fit settings, cleaned as DataFrame jobs.

* ``validate_fit_params``: resolve defaults and flag invalid settings rows.
* ``current_observations``: one current version per observation.
* ``clean_feature_cells``: deduplicated cells joined to the catalogue, with a
  quarantine of bad cells and a reason for each.

All three are aggregations with map-side combine; a key holding a third of all
rows collapses in partial aggregation before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouse.functions.parse import is_finite
from grouse.functions.sizing import bounded_broadcast, parts_to_sort

# Defaults of the fit settings: relaxation, iteration cap, tolerances.
DEFAULT_ALPHA = 1.0
DEFAULT_MAX_ITERS = 100
DEFAULT_ABS_TOL = 1e-4
DEFAULT_REL_TOL = 1e-2

# Most catalogue rows a join may broadcast; larger catalogues shuffle.
CATALOGUE_BROADCAST_ROWS = 2_000_000


def _missing(col):
    return col.isNull() | F.isnan(col)


def _present(name: str):
    c = F.col(name)
    return F.when(~_missing(c), c)


def validate_fit_params(params: DataFrame) -> DataFrame:
    """Check every settings row; resolve defaults; flag invalid rows.

    Reasons, first failing wins: ``penalty_missing``, ``penalty_twice``,
    ``penalty_negative``, ``rho_not_positive``, ``alpha_range``,
    ``max_iters_not_positive``, ``tolerance_negative``, ``groups_not_positive``.
    A NaN setting counts as missing.
    """
    resolved = params.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        _present("lambda").cast("double").alias("lambda"),
        _present("lambda_ratio").cast("double").alias("lambda_ratio"),
        _present("rho").cast("double").alias("rho"),
        F.coalesce(_present("alpha"), F.lit(DEFAULT_ALPHA)).cast("double").alias("alpha"),
        F.coalesce(F.col("max_iters"), F.lit(DEFAULT_MAX_ITERS)).cast("int").alias("max_iters"),
        F.coalesce(_present("abs_tol"), F.lit(DEFAULT_ABS_TOL)).cast("double").alias("abs_tol"),
        F.coalesce(_present("rel_tol"), F.lit(DEFAULT_REL_TOL)).cast("double").alias("rel_tol"),
        F.col("num_groups").cast("int").alias("num_groups"),
    )
    lam, ratio = F.col("lambda"), F.col("lambda_ratio")
    reason = (
        F.when(lam.isNull() & ratio.isNull(), "penalty_missing")
        .when(lam.isNotNull() & ratio.isNotNull(), "penalty_twice")
        .when(F.coalesce(lam < 0, F.lit(False)) | F.coalesce(ratio < 0, F.lit(False)), "penalty_negative")
        .when(F.col("rho").isNull() | (F.col("rho") <= 0), "rho_not_positive")
        .when((F.col("alpha") <= 0) | (F.col("alpha") > 2), "alpha_range")
        .when(F.col("max_iters") < 1, "max_iters_not_positive")
        .when((F.col("abs_tol") < 0) | (F.col("rel_tol") < 0), "tolerance_negative")
        .when(F.col("num_groups").isNull() | (F.col("num_groups") < 1), "groups_not_positive")
    )
    return resolved.select(
        "run_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "lambda",
        "lambda_ratio",
        "rho",
        "alpha",
        "max_iters",
        "abs_tol",
        "rel_tol",
        "num_groups",
    )


def settings_row(params: DataFrame, run_id: int) -> dict:
    """The validated settings of one run as a dict; a clear error if invalid."""
    rows = validate_fit_params(params).where(F.col("run_id") == run_id).collect()
    if not rows:
        raise ValueError(f"fit settings: no row with run_id {run_id}")
    row = rows[0].asDict()
    if not row["valid"]:
        raise ValueError(f"fit settings: run_id {run_id} is invalid ({row['reason']})")
    return row


def observation_versions(observations: DataFrame) -> DataFrame:
    """Distinct versions ``(obs_id, response, recorded_at, loaded_at)``; exact repeats once."""
    return observations.select(
        F.col("obs_id").cast("bigint").alias("obs_id"),
        F.col("response").cast("double").alias("response"),
        F.col("recorded_at").cast("timestamp").alias("recorded_at"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    ).dropDuplicates()


def version_order() -> F.Column:
    """Sort key of a version: latest load, then non-null, then greatest response."""
    return F.struct(
        F.col("loaded_at"), F.col("response").isNotNull(), F.col("response"), F.col("recorded_at")
    )


def current_from_versions(versions: DataFrame) -> DataFrame:
    """Fold distinct versions into one current row per ``obs_id``."""
    current = versions.groupBy("obs_id").agg(
        F.max_by(F.struct("response", "recorded_at", "loaded_at"), version_order()).alias("cur"),
        F.count("*").alias("versions"),
    )
    return current.select(
        "obs_id",
        F.col("cur.response").alias("response"),
        F.col("cur.response").isNotNull().alias("labelled"),
        F.col("cur.recorded_at").alias("recorded_at"),
        F.col("cur.loaded_at").alias("loaded_at"),
        "versions",
    )


def current_observations(observations: DataFrame) -> DataFrame:
    """One current version per observation.

    The current version has the latest ``loaded_at``; among ties the greatest
    non-null response wins. ``versions`` counts distinct rows of the id, so
    re-running on input with extra exact repeats gives the same result.
    """
    return current_from_versions(observation_versions(observations))


@dataclass
class CleanCells:
    """Sparse cells with the reason for which each cannot enter a model, null for good ones.

    ``clean``: ``(obs_id, feature_id, value, group_id, position)`` and the columns of observations that were asked for,
    one row per kept pair. ``quarantine``: ``(obs_id, feature_id, value, reason)``.
    """

    classified: DataFrame

    @property
    def clean(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNull()).drop("reason")

    @property
    def quarantine(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNotNull()).select("obs_id", "feature_id", "value", "reason")

    def reason_counts(self) -> DataFrame:
        return self.quarantine.groupBy("reason").agg(F.count("*").alias("cells"))

    def write(self, path: str) -> CleanCells:
        """Write all cells to ``cells`` in one pass, good ones apart (``kept``), and return them as written.

        ``quarantine`` and ``reason_counts`` are written beside them from the few that are not good.
        """
        spark = self.classified.sparkSession
        marked = self.classified.withColumn("kept", F.col("reason").isNull())
        marked.write.mode("overwrite").partitionBy("kept").parquet(f"{path}/cells")
        read = spark.read.schema(marked.schema).parquet(f"{path}/cells")
        bad = CleanCells(read.where(~F.col("kept")).drop("kept"))
        bad.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
        bad.reason_counts().write.mode("overwrite").parquet(f"{path}/reason_counts")
        return WrittenCells(read)


class WrittenCells(CleanCells):
    """Cells read back, of which only the files of the kind asked for are read."""

    @property
    def clean(self) -> DataFrame:
        return self.classified.where("kept").drop("reason", "kept")

    @property
    def quarantine(self) -> DataFrame:
        return self.classified.where("not kept").select("obs_id", "feature_id", "value", "reason")


def catalogue(feature_groups: DataFrame) -> DataFrame:
    """Catalogue columns the design needs: ``(feature_id, group_id, position)``."""
    return feature_groups.select(
        F.col("feature_id").cast("bigint").alias("feature_id"),
        F.col("group_id").cast("bigint").alias("group_id"),
        F.col("position").cast("int").alias("position"),
    )


def _distinct_with_range(rows: DataFrame, latest: tuple = ()) -> DataFrame:
    """Distinct cells with the ``least`` and ``most`` value of their pair; of repeats, the first by ``latest`` stays."""
    pair = Window.partitionBy("obs_id", "feature_id")
    repeats = Window.partitionBy("obs_id", "feature_id", "value").orderBy(*(latest or ["value"]))
    once = rows.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").drop("repeat")
    return once.withColumn("least", F.min("value").over(pair)).withColumn("most", F.max("value").over(pair))


def merge_classified(batches: DataFrame) -> DataFrame:
    """Cells that :func:`classify_cells` classified in batches (``batch_id``), as if all had come together.

    Repeats count once, as the latest batch found them, and a pair whose values differ between batches is a conflict.
    """
    cells = _distinct_with_range(batches.repartition(parts_to_sort(batches), "obs_id"), (F.desc("batch_id"),))
    own = F.col("reason").isin("null_value", "nan_value")
    reason = F.when(~F.coalesce(own, F.lit(False)) & (F.col("least") != F.col("most")), "conflict").otherwise(F.col("reason"))
    return cells.withColumn("reason", reason).drop("batch_id", "least", "most")


def classify_cells(
    cells: DataFrame, feature_groups: DataFrame, observations: DataFrame, keep: tuple[str, ...] = (), parts: int | None = None
) -> DataFrame:
    """Distinct cells with catalogue keys and the first failing reason (null if good).

    Reasons in order: ``null_value``, ``nan_value`` (NaN or infinite),
    ``conflict`` (the pair has two or more distinct non-null values; every row
    of it is bad), ``unknown_feature``, ``unknown_observation``.

    Cells are shuffled and sorted once, by observation: dropping repeats, comparing a pair's values and looking up
    its observation all work on that order, and no task holds a hash table of its cells. ``keep`` names columns of
    ``observations`` to add to each cell; ``observations`` must then have one row per id. ``parts`` is the number of parts
    they are shuffled into; without it, the cells are counted first.
    """
    rows = cells.select(
        F.col("obs_id").cast("bigint").alias("obs_id"),
        F.col("feature_id").cast("bigint").alias("feature_id"),
        # Adding 0 turns -0.0 into 0.0, the same value.
        (F.col("value").cast("double") + F.lit(0.0)).alias("value"),
    ).repartition(parts or parts_to_sort(cells), "obs_id")
    with_range = _distinct_with_range(rows)
    cat = bounded_broadcast(
        catalogue(feature_groups).withColumn("known_feature", F.lit(True)), CATALOGUE_BROADCAST_ROWS
    )
    known_obs = observations.select(F.col("obs_id").cast("bigint").alias("obs_id"), *keep)
    known_obs = (known_obs if keep else known_obs.distinct()).withColumn("known_obs", F.lit(True))
    joined = with_range.join(known_obs, "obs_id", "left").join(cat, "feature_id", "left")
    value = F.col("value")
    reason = (
        F.when(value.isNull(), "null_value")
        .when(~is_finite(value), "nan_value")
        .when(F.col("least") != F.col("most"), "conflict")
        .when(F.col("known_feature").isNull(), "unknown_feature")
        .when(F.col("known_obs").isNull(), "unknown_observation")
    )
    return joined.select("obs_id", "feature_id", "value", "group_id", "position", *keep, reason.alias("reason"))


def clean_feature_cells(cells: DataFrame, feature_groups: DataFrame, observations: DataFrame, keep: tuple[str, ...] = ()) -> CleanCells:
    """Deduplicate cells, keep those that can enter a model, quarantine the rest.

    Cells of features with a null group are kept with a null group; explicit
    zeros are kept. For ``keep`` see :func:`classify_cells`.
    """
    return CleanCells(classify_cells(cells, feature_groups, observations, keep))
