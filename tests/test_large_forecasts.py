"""Test that deduplicating forecast input uses more partitions, not larger ones, as the panel grows."""

from rationlens.operators import partitioning
from rationlens.plans import forecasts
from tests.building import write_data_dir, make_baseline_reports


def test_latest_reports_are_shuffled_into_bounded_partitions(
    spark, tmp_path, monkeypatch, many_partitions
):
    training_dfs = []
    original_fit = forecasts.fit_forecasters
    monkeypatch.setattr(
        forecasts,
        "fit_forecasters",
        lambda df, *args: training_dfs.append(df) or original_fit(df, *args),
    )
    monkeypatch.setattr(partitioning, "SHUFFLED_PER_TASK", 50, raising=False)
    data_dir = write_data_dir(
        tmp_path, monthly_panel=make_baseline_reports(range(1, 41), districts=20)
    )
    assert forecasts.forecast_next_year(spark, data_dir).count() == 40 * 12
    rows_per_task = [
        row_count
        for _, row_count in training_dfs[0]
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 1_600 and max(rows_per_task) < 100
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
