import pytest

from rationlens import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_option_types_match_job_keyword_arguments():
    parse = cli.build_parser().parse_args
    assert parse(["choose_cluster_count", "data", "--counts", "3", "5"]).counts == [
        3,
        5,
    ]
    assert parse(["training_sample", "data", "--fraction", "0.5"]).fraction == 0.5
    options = parse(
        [
            "build_monthly_panel",
            "data",
            "--districts-per-state",
            "200",
            "--split-commodities",
        ]
    )
    assert (options.districts_per_state, options.split_commodities, options.output) == (
        200,
        True,
        None,
    )
    with pytest.raises(SystemExit):
        parse(["training_sample", "data", "--fraction", "half"])


def test_saves_and_prints_job_result(spark, odd_data, tmp_path, capsys):
    cli.main(["report_sample", odd_data, "--size", "7", "--save", f"{tmp_path}/sample"])
    assert spark.read.parquet(f"{tmp_path}/sample").count() == 7
    assert "anomaly_score" in capsys.readouterr().out
