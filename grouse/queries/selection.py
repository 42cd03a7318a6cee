"""Jobs that choose, test and refit sparse models: ``feature_cells``, ``feature_groups``, ``observations``."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouse.operators.sparse import SparseDesign, sparse_design
from grouse.plans.descent import descend, eigen_blocks
from grouse.plans.sparse import summarise
from grouse.plans.training_sets import fit_sets, moments, numbered_features, without_one_part
from grouse.queries.sparse import DEFAULT_RATIOS, cleaned_inputs
from grouse.session import read_table, work_path
from grouse.sources.tables import catalogue, clean_feature_cells, current_observations, version_order

#: Penalty fractions of lambda_max that cross-validation compares.
CHOICES = (0.5, 0.2, 0.1, 0.05, 0.02, 0.01, 0.005, 0.002)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _design(spark: SparkSession, data_dir: str) -> SparseDesign:
    return sparse_design(*cleaned_inputs(spark, data_dir))


def _month(time: str) -> Column:
    """Calendar month in UTC, whatever the session's time zone, counted from year 0."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(time).cast("timestamp")) / 86_400_000_000).cast("int"))
    return (F.year(day) * 12 + F.month(day) - 1).cast("bigint")


def choose_penalty(
    spark: SparkSession, data_dir: str, folds: int = 5, ratios: tuple[float, ...] = CHOICES, out_dir: str | None = None
) -> DataFrame:
    """Cross-validated error at each fraction of ``lambda_max``, and which is best.

    The cells are summed once for each fold; a training set's sums are the total less its fold. Beside the result,
    ``fold_errors`` (every fold and ratio) and ``coefficients`` (all data at the best ratio) are written under ``out_dir``.
    No labelled observation gives no rows.
    """
    if folds < 2:
        raise ValueError(f"folds must be at least 2, got {folds}")
    path = out_dir or work_path(spark, "choose_penalty")
    design = _design(spark, data_dir)
    features = numbered_features(design.cells)
    part = F.pmod("obs_id", F.lit(folds)).cast("bigint")
    observations = design.response.select("obs_id", part.alias("part"), "response", F.lit(1.0).alias("weight"))
    sums = _stored(moments(design.cells, observations, features), f"{path}/moments")
    fits = _stored(fit_sets(without_one_part(sums, folds), features, ratios), f"{path}/fits")

    errors = fits.where(F.col("part") < folds)
    _stored(errors.select(F.col("part").alias("fold"), "lambda_ratio", "penalty", "test_observations", "squared_error"), f"{path}/fold_errors")
    errors = errors.groupBy("lambda_ratio").agg((F.sum("squared_error") / F.sum("test_observations")).alias("cv_error"))
    final = fits.where(F.col("part") == folds).select("lambda_ratio", "penalty", "coef")
    # One row for each ratio from here on.
    ranked = final.join(errors, "lambda_ratio").withColumn("best", F.row_number().over(Window.orderBy("cv_error", F.desc("lambda_ratio"))) == 1)
    ranked = _stored(ranked, f"{path}/ranked")
    best = ranked.where("best").select("lambda_ratio", F.posexplode("coef").alias("f", "coef"))
    if len(features):
        _stored(best.join(F.broadcast(spark.createDataFrame(features)), "f").select("lambda_ratio", "feature_id", "group_id", "coef"), f"{path}/coefficients")
    return ranked.select("lambda_ratio", "penalty", "cv_error", "best")


def backtest_by_month(spark: SparkSession, data_dir: str, ratio: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """How well a fit on what was known before each month predicts that month's responses.

    Each version of an observation holds from the first month that starts after its arrival until a later one replaces it. Only these changes are summed;
    a month's training set is the running total of all changes up to it, so a later correction cannot reach back.
    """
    path = out_dir or work_path(spark, "backtest_by_month")
    clean, current = cleaned_inputs(spark, data_dir)
    cells = clean.where("group_id is not null").select("obs_id", "feature_id", "group_id", "value")
    features = numbered_features(cells)

    versions = read_table(spark, data_dir, "observations").select("obs_id", F.col("response").cast("double").alias("response"), "recorded_at", "loaded_at")
    # A month's new version is the latest of those that arrived in the month before it.
    known = versions.groupBy("obs_id", (_month("loaded_at") + 1).alias("part")).agg(F.max_by("response", version_order()).alias("response"))
    before = F.lag("response").over(Window.partitionBy("obs_id").orderBy("part"))
    known = known.withColumn("before", before)
    gone = F.struct(F.col("before").alias("response"), F.lit(-1.0).alias("weight"))
    come = F.struct("response", F.lit(1.0).alias("weight"))
    changes = known.where("not response <=> before").select("obs_id", "part", F.explode(F.array(gone, come)).alias("c")).select("obs_id", "part", "c.*").where("response is not null")
    changes = _stored(changes, f"{path}/changes")

    # Labelled current observations of the month that its training set lacks: those not labelled by what was known before.
    tested = current.where("labelled and recorded_at is not null").select("obs_id", _month("recorded_at").alias("part"), "response")
    trained = tested.join(changes.select("obs_id", F.col("part").alias("since"), F.col("weight").alias("w")), "obs_id").where("since <= part")
    trained = trained.groupBy("obs_id").agg(F.sum("w").alias("w")).where("w > 0").select("obs_id")
    tested = tested.join(trained, "obs_id", "left_anti").withColumn("weight", F.lit(1.0))
    # Both are summed in one pass over the cells: changes in even parts, tests in odd ones.
    part = F.col("part") * 2
    each = changes.withColumn("part", part).unionByName(tested.withColumn("part", part + 1))
    both = _stored(moments(cells, each, features), f"{path}/moments").withColumn("tested", F.col("part") % 2 == 1)
    both = both.withColumn("part", F.floor(F.col("part") / 2).cast("bigint"))
    tests, sums = both.where("tested").drop("tested"), both.where("not tested").drop("tested")

    months = [r.part for r in tests.select("part").distinct().sort("part").collect()]
    if not months:
        return spark.createDataFrame([], "month date, train_observations long, test_observations long, model_error double, mean_error double")
    later = F.explode(F.filter(F.array(*(F.lit(m).cast("bigint") for m in months)), lambda m: m >= F.col("since")))
    train = sums.withColumnRenamed("part", "since").select("a", "b", F.col("value").alias("train"), F.lit(0.0).alias("test"), later.alias("part"))
    both = train.unionByName(tests.select("a", "b", "part", F.lit(0.0).alias("train"), F.col("value").alias("test")))
    sets = both.groupBy("part", "a", "b").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    fits = fit_sets(sets, features, [ratio]).where("train_observations > 0.5 and test_observations > 0.5")
    first_day = F.make_date(F.floor(F.col("part") / 12).cast("int"), (F.col("part") % 12 + 1).cast("int"), F.lit(1))
    n = F.col("test_observations")
    return _stored(
        fits.select(
            first_day.alias("month"),
            F.round("train_observations").cast("bigint").alias("train_observations"),
            F.round(n).cast("bigint").alias("test_observations"),
            (F.col("squared_error") / n).alias("model_error"),
            (F.col("squared_error_of_mean") / n).alias("mean_error"),
        ),
        f"{path}/result",
    )


def group_screen_path(spark: SparkSession, data_dir: str, ratios: tuple[float, ...] = DEFAULT_RATIOS) -> DataFrame:
    """Which groups can be left out before each fit of a falling path of penalties, without changing the fit.

    A group's correlation with the residual cannot grow from one penalty to the next by more than its largest singular
    value allows; ``bound`` adds that growth to ``score``, its correlation at the penalty before.
    """
    falling = sorted(set(ratios), reverse=True)
    if not falling or not all(0 < r <= 1 for r in falling):
        raise ValueError(f"ratios must lie in (0, 1], got {list(ratios)}")
    summary = summarise(spark, _design(spark, data_dir))
    gram, q = summary.space.cross_gram[:-1, :-1], summary.space.cross_gram[:-1, -1]
    blocks, top = eigen_blocks(gram, summary.features["group_id"].to_numpy()), summary.lambda_max
    length = float(np.sqrt(summary.space.cross_gram[-1, -1]))
    x, before, rows = np.zeros(len(q)), top, []
    for ratio in falling:
        penalty, left = ratio * top, q - gram @ x
        for block in blocks:
            score = float(np.linalg.norm(left[block.rows]))
            bound = score + np.sqrt(block.top) * length * (before / penalty - 1) if penalty else score
            rows.append((float(ratio), block.group_id, penalty, score, float(bound), bool(ratio == 1 or bound < before)))
        x, before = descend(gram, q, blocks, penalty, x) if ratio < 1 else x, penalty
    return spark.createDataFrame(rows, "lambda_ratio double, group_id long, penalty double, score double, bound double, discarded boolean")


def refit_selected_groups(spark: SparkSession, data_dir: str, ratio: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """Coefficients of the groups that a fit selects, refitted together by least squares without a penalty.

    Of several best refits, the one of least norm is taken. No selected group gives no rows.
    """
    if not 0 < ratio <= 1:
        raise ValueError(f"ratio must lie in (0, 1], got {ratio}")
    summary = summarise(spark, _design(spark, data_dir))
    gram, q = summary.space.cross_gram[:-1, :-1], summary.space.cross_gram[:-1, -1]
    features = summary.features
    x = descend(gram, q, eigen_blocks(gram, features["group_id"].to_numpy()), ratio * summary.lambda_max, np.zeros(len(q)))
    chosen = features["group_id"].isin(features.loc[x != 0, "group_id"]).to_numpy() & (ratio < 1)
    refit = np.linalg.pinv(gram[np.ix_(chosen, chosen)], rcond=1e-11, hermitian=True) @ q[chosen]
    rows = zip(features["feature_id"][chosen].tolist(), features["group_id"][chosen].tolist(), x[chosen].tolist(), refit.tolist())
    result = spark.createDataFrame(list(rows), "feature_id long, group_id long, fit_coef double, refit_coef double")
    return _stored(result, out_dir or work_path(spark, "refit_selected_groups"))


def selection_stability(spark: SparkSession, data_dir: str, ratio: float = 0.01, folds: int = 6) -> DataFrame:
    """How often each group is selected when the model is refitted on every half of the data.

    The cells are summed once for each fold, and a half is the sum of its folds. Its penalty is ``ratio`` of its
    own ``lambda_max``. ``mean_norm`` is the mean length of a group's coefficients over all halves. A design without cells gives no rows.
    """
    if folds < 2 or folds % 2:
        raise ValueError(f"folds must be an even number, got {folds}")
    design = _design(spark, data_dir)
    features = numbered_features(design.cells)
    if not len(features):
        return spark.createDataFrame([], "group_id long, times_selected int, mean_norm double")
    observations = design.response.select("obs_id", F.pmod("obs_id", F.lit(folds)).cast("bigint").alias("part"), "response", F.lit(1.0).alias("weight"))
    sums = _stored(moments(design.cells, observations, features), work_path(spark, "selection_stability-moments"))
    halves = list(combinations(range(folds), folds // 2))
    holds = spark.createDataFrame([(fold, k) for k, half in enumerate(halves) for fold in half], "part long, half long")
    sets = sums.join(F.broadcast(holds), "part").groupBy(F.col("half").alias("part"), "a", "b").agg(F.sum("value").alias("train"), F.lit(0.0).alias("test"))

    coefficients = fit_sets(sets, features, [ratio]).select("part", F.posexplode("coef").alias("f", "x"))
    owners = F.broadcast(spark.createDataFrame(features[["f", "group_id"]]))
    norms = coefficients.join(owners, "f").groupBy("group_id", "part").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    return norms.groupBy("group_id").agg(F.count_if(F.col("norm") > 0).cast("int").alias("times_selected"), (F.sum("norm") / len(halves)).alias("mean_norm"))


def left_out_features(spark: SparkSession, data_dir: str, ratio: float = 0.01) -> DataFrame:
    """Features outside every group that the fit would take up if each were offered as a group of its own.

    These are features without a group and those that the catalogue lacks. ``score`` is a feature's correlation with what the fit
    leaves unexplained; above the penalty, the feature ``enters``, and ``coef`` is its best coefficient beside the fitted model.
    """
    if not 0 < ratio <= 1:
        raise ValueError(f"ratio must lie in (0, 1], got {ratio}")
    path = work_path(spark, "left_out_features")
    cells, groups, versions = (read_table(spark, data_dir, t) for t in ("feature_cells", "feature_groups", "observations"))
    known = catalogue(groups)
    ids = cells.select(F.col("feature_id").cast("bigint").alias("feature_id")).distinct()
    unknown = ids.join(known, "feature_id", "left_anti").withColumn("group_id", F.lit(None).cast("bigint")).withColumn("position", F.lit(None).cast("int"))
    current = _stored(current_observations(versions), f"{path}/current")
    clean = clean_feature_cells(cells, known.unionByName(unknown), current, keep=("labelled",)).write(path).clean
    design = sparse_design(clean, current)

    features, top, x = numbered_features(design.cells), 0.0, np.zeros(0)
    if len(features):
        summary = summarise(spark, design)
        gram, q = summary.space.cross_gram[:-1, :-1], summary.space.cross_gram[:-1, -1]
        features, top, x = summary.features, summary.lambda_max, np.zeros(len(q))
        if ratio < 1:
            x = descend(gram, q, eigen_blocks(gram, features["group_id"].to_numpy()), ratio * top, x)
    model = spark.createDataFrame([(int(f), float(c)) for f, c in zip(features["feature_id"], x) if c], "feature_id long, x double")
    explained = design.cells.join(F.broadcast(model), "feature_id").groupBy("obs_id").agg(F.sum(F.col("value") * F.col("x")).alias("explained"))
    left = design.response.join(explained, "obs_id", "left").select("obs_id", (F.col("response") - F.coalesce("explained", F.lit(0.0))).alias("left"))

    offered = clean.where("group_id is null").join(left, "obs_id").groupBy("feature_id")
    offered = offered.agg(F.sum(F.col("value") * F.col("left")).alias("q"), F.sum(F.col("value") * F.col("value")).alias("size"))
    offered = offered.join(known.select("feature_id").distinct().withColumn("known", F.lit(True)), "feature_id", "left")
    score, penalty = F.abs("q"), F.lit(ratio * top)
    coef = F.when(score > penalty, F.signum("q") * (score - penalty) / F.col("size")).otherwise(0.0)
    return offered.select("feature_id", F.coalesce("known", F.lit(False)).alias("known"), score.alias("score"), (score > penalty).alias("enters"), coef.alias("coef"))
