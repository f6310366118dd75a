import pytest

from cityledger import cli
from cityledger.sources.files import read_table, table_path
from tests.compare import data_dir


def test_cli_runs_ingest_and_impact(spark, tmp_path, capsys):
    d = data_dir("sf0.001")
    cli.main(["ingest-rentals", table_path(d, "bike_rentals"), str(tmp_path / "r"), str(tmp_path / "q")], spark)
    assert spark.read.parquet(str(tmp_path / "r")).count() > 0
    zones_csv = str(tmp_path / "zones")
    read_table(spark, d, "taxi_zones").coalesce(1).write.option("header", True).csv(zones_csv)
    cli.main(["impact", table_path(d, "taxi_trips"), zones_csv, str(tmp_path / "impact")], spark)
    assert spark.read.option("header", True).csv(str(tmp_path / "impact")).columns == ["total"]
    cli.main(["taxi-app", table_path(d, "legacy_trips"), zones_csv], spark)
    assert "ride-sharing total impact" in capsys.readouterr().out


def test_cli_refuses_missing_arguments():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["impact", "trips.parquet"])
