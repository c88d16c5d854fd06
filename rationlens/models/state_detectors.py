"""Per-state k-means detectors, fitted together in shared passes over the data.

Detectors are stored as a table with one row per state and joined to the reports. A state's rows are never collected
in one place, so large states stay distributed across the cluster and any number of states is supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    get,
    least,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    when,
)

from rationlens.domain import FEATURE_COLUMNS, SEED
from rationlens.functions.columns import with_computed_columns
from rationlens.functions.draws import keyed_uniform
from rationlens.functions.numbers import null_to_nan, squared_distance
from rationlens.models.clustering import CLUSTERS, ITERATIONS
from rationlens.models.scaling import fitted_divisor, scaled_name
from rationlens.models.store import ModelUnavailableError, has_only_model_table
from rationlens.operators.distances import with_nearest_cluster, with_squared_distances
from rationlens.operators.joins import join_lookup, measure_size_bytes
from rationlens.operators.ranking import top_n_per_group
from rationlens.sources import files
from rationlens.sources.scratch import materialize
from rationlens.sources.tables import read_table, create_small_df

# Subdirectory of the models directory that holds the detectors.
STATE_DETECTORS = "state_detectors"

# Minimum number of usable reports required to fit a state's detector.
MIN_REPORTS = 100

# Number of reports sampled per state as candidate initial centres.
INIT_CANDIDATES = 100

_SCALED_COLUMNS = [scaled_name(feature) for feature in FEATURE_COLUMNS]


def fit_per_state(
    df: DataFrame,
    num_clusters: int = CLUSTERS,
    min_reports: int = MIN_REPORTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a detector per state with enough reports, as one row of ``divisors``, ``centers`` and ``cluster_numbers``."""
    scalings = (
        df.where("state IS NOT NULL")
        .groupBy("state")
        .agg(
            count("*").alias("records"),
            F.array(*map(fitted_divisor, FEATURE_COLUMNS)).alias("divisors"),
            F.array(*map(avg, FEATURE_COLUMNS)).alias("means"),
        )
        .where(col("records") >= min_reports)
    )
    scalings = materialize(scalings, "state_scalings")
    points = _with_scaled_features(
        join_lookup(df, scalings.select("state", "divisors"), ["state"])
    )
    points = materialize(points.select("state", *_SCALED_COLUMNS), "state_points")

    centers = materialize(
        _initialize_centers(
            points, _compute_scaled_means(scalings), num_clusters, seed
        ),
        "start",
    )
    size_bytes = measure_size_bytes(centers)
    for _ in range(ITERATIONS):
        centers = materialize(
            _update_centers(
                _assign_clusters(points, centers, num_clusters, size_bytes), centers
            ),
            "centers",
        )
    numbered_centers = centers.withColumn(
        "cluster_numbers", lit(list(range(num_clusters)))
    )
    return materialize(
        scalings.select("state", "records", "divisors").join(numbered_centers, "state"),
        "state_detectors",
    )


def load_state_detectors(spark: SparkSession, models_dir: str) -> DataFrame:
    """Load the saved detectors and thresholds, falling back to the two per-state parameter tables."""
    if has_only_model_table(spark, models_dir, STATE_DETECTORS, "saved_state_scales"):
        entry = struct("cluster_no", F.array(*FEATURE_COLUMNS).alias("center"))
        entries = sort_array(collect_list(entry))
        centers = read_table(spark, models_dir, "saved_state_centers").groupBy("state")
        centers = centers.agg(
            entries["center"].alias("centers"),
            entries["cluster_no"].alias("cluster_numbers"),
        )
        scalings = read_table(spark, models_dir, "saved_state_scales").withColumn(
            "divisors", F.array(*FEATURE_COLUMNS)
        )
        return materialize(
            scalings.drop(*FEATURE_COLUMNS).join(centers, "state"), "state_detectors"
        )
    if not files.exists(spark, f"{models_dir}/{STATE_DETECTORS}"):
        raise ModelUnavailableError(f"There are no state detectors in {models_dir}.")
    return spark.read.parquet(f"{models_dir}/{STATE_DETECTORS}")


def score_per_state(df: DataFrame, detectors: DataFrame) -> DataFrame:
    """Add ``cluster`` and ``anomaly_score`` using each state's detector; both are null for states without one."""
    size_bytes = measure_size_bytes(detectors)
    num_clusters = detectors.agg(F.max(size("centers"))).first()[0] or 1
    joined_df = join_lookup(
        df,
        detectors.select("state", "divisors", "cluster_numbers"),
        ["state"],
        "left",
        size_bytes,
    )
    # Unmatched reports join to a placeholder detector. An outer join would triple the generated code with null checks.
    has_detector = col("divisors").isNotNull()
    key_columns = {
        "_own_state": col("state"),
        "state": when(has_detector, col("state")),
    }
    keyed_df = _with_scaled_features(joined_df).withColumns(key_columns)
    placeholder_df = create_small_df(df.sparkSession, [[None]], "state string")
    scored_df = _assign_clusters(
        keyed_df,
        detectors.unionByName(placeholder_df, allowMissingColumns=True),
        num_clusters,
        size_bytes,
    )
    output_columns = {
        "state": col("_own_state"),
        "cluster": get("cluster_numbers", "cluster"),
        "anomaly_score": when(has_detector, col("anomaly_score")),
    }
    return scored_df.withColumns(output_columns).drop(
        "_own_state", "divisors", "cluster_numbers", *_SCALED_COLUMNS
    )


def _scale_sql(value: str, index: int) -> str:
    return f"if(divisors[{index}] = 0, 0D, {value} / divisors[{index}])"


def _with_scaled_features(df: DataFrame) -> DataFrame:
    scaled = {
        scaled_name(feature): null_to_nan(_scale_sql(feature, index))
        for index, feature in enumerate(FEATURE_COLUMNS)
    }
    return df.withColumns(scaled)


def _assign_clusters(
    points: DataFrame, centers: DataFrame, num_clusters: int, size_bytes: int
) -> DataFrame:
    """Assign each point to its state's nearest centre. Centres are flattened before the join to avoid per-report work.

    States with fewer centres are padded with copies of their first centre, which never win a tie.
    """
    center_columns = {
        cluster: [f"_center_{cluster}_{index}" for index in range(len(FEATURE_COLUMNS))]
        for cluster in range(num_clusters)
    }
    center_exprs = [
        f"coalesce(get(centers, {cluster})[{index}], centers[0][{index}], 0D) AS {name}"
        for cluster in center_columns
        for index, name in enumerate(center_columns[cluster])
    ]
    joined_df = join_lookup(
        points,
        centers.selectExpr("state", *center_exprs),
        ["state"],
        lookup_bytes=size_bytes,
    )
    distance_columns = {cluster: f"_to_center_{cluster}" for cluster in center_columns}
    distances_df = with_squared_distances(
        joined_df,
        _SCALED_COLUMNS,
        {
            distance_columns[cluster]: center_columns[cluster]
            for cluster in center_columns
        },
    )
    return with_nearest_cluster(
        distances_df.select(*points.columns, *distance_columns.values()),
        distance_columns,
    )


def _compute_scaled_means(scalings: DataFrame) -> DataFrame:
    """Return each state's report count and scaled feature means."""
    means = [
        _scale_sql(f"means[{index}]", index) for index in range(len(FEATURE_COLUMNS))
    ]
    return scalings.selectExpr(
        "state", "records", f"array({', '.join(means)}) AS origin"
    )


def _initialize_centers(
    points: DataFrame, state_means: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Select initial centres from a weighted sample of distinct points that favours those far from the state mean.

    As in k-means++, outliers can get their own centre, but this takes a single pass. Each candidate is weighted by
    the number of reports it represents, and centres are added greedily to minimize the weighted cost.
    """
    distinct_points = join_lookup(
        points.groupBy(points.columns).count(), state_means, ["state"]
    )
    sq_distance_to_mean = squared_distance(
        _SCALED_COLUMNS, [f"origin[{index}]" for index in range(len(FEATURE_COLUMNS))]
    )
    sampling_prob = (
        col("count")
        / col("records")
        * (1 + sq_distance_to_mean / len(FEATURE_COLUMNS))
        / 2
    )
    weighted_points = distinct_points.withColumn(
        "point", F.array(*_SCALED_COLUMNS)
    ).select(
        "state",
        "point",
        (col("count") / least(lit(1), INIT_CANDIDATES * sampling_prob)).alias("weight"),
        (
            -log1p(-keyed_uniform("point", seed, "starting_center")) / sampling_prob
        ).alias("ticket"),
    )
    samples_by_state = top_n_per_group(
        weighted_points, ["state"], ["ticket", "point"], INIT_CANDIDATES
    ).groupBy("state")
    candidates = samples_by_state.agg(
        sort_array(collect_list(struct("place", "point", "weight"))).alias("drawn")
    )

    sq_distance_sql = _array_sum_sql(
        "zip_with(center.point, other.point, (x, y) -> (x - y) * (x - y))"
    )
    costs_sql = f"transform(drawn, center -> transform(drawn, other -> other.weight * {sq_distance_sql}))"
    min_costs_sql = "zip_with(own, so_far.costs, (x, y) -> least(x, y))"
    new_centers_sql = "array_append(so_far.centers, drawn[no].point)"
    options_sql = f"transform(costs, (own, no) -> struct({_array_sum_sql(min_costs_sql)} total, {new_centers_sql} centers, {min_costs_sql} costs))"
    initial_acc_sql = "struct(0D total, slice(drawn.point, 1, 0) centers, slice(costs[0], 1, 0) costs)"
    greedy_sql = f"aggregate(sequence(1, {num_clusters}), {initial_acc_sql}, (so_far, step) -> array_min({options_sql}))"
    return with_computed_columns(candidates, {"costs": expr(costs_sql)}).selectExpr(
        "state", f"{greedy_sql}.centers AS centers"
    )


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (total, term) -> total + term)"


def _update_centers(assigned_df: DataFrame, centers: DataFrame) -> DataFrame:
    """Update each centre to the mean of its assigned rows. Empty clusters keep their previous centre."""
    means = assigned_df.groupBy("state", "cluster").agg(
        F.array(*map(avg, _SCALED_COLUMNS)).alias("mean")
    )
    by_state = means.unionByName(centers, allowMissingColumns=True).groupBy("state")
    merged_df = by_state.agg(
        expr("first(centers, true) AS centers"),
        expr(
            "map_from_entries(collect_list(struct(cluster, mean)) FILTER (WHERE cluster IS NOT NULL)) AS means"
        ),
    )
    return merged_df.selectExpr(
        "state",
        "transform(centers, (center, no) -> coalesce(means[no], center)) AS centers",
    )
