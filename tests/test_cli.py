"""End-to-end CLI tests, from a settings file and a synthetic download to golden copy queries."""

import pytest

from barsmith import schemas
from barsmith.cli import main
from barsmith.operators.decode.csv_responses import HEADER
from barsmith.sources.database import Database
from tests.support import collect_sorted_tuples, write_part


@pytest.fixture
def data(tmp_path) -> str:
    response = {
        "response_id": 1,
        "source": "stooq",
        "vendor_symbol": "aaa.us",
        "ingest_seq": 1,
        "attempt": 1,
        "status_code": 200,
        "body": f"{HEADER}\n2024-01-02,10,12,0,11,100",
    }
    write_part(tmp_path / "data", schemas.LANDED_RESPONSES, [response])
    write_part(tmp_path / "data", schemas.LANDED_FRAMES, [])
    settings = "instruments: [{instrument_id: AAA, stooq: aaa.us}]"
    (tmp_path / "data/settings.yml").write_text(settings)
    return str(tmp_path / "data")


def run(command: str, data_dir: str, *args: str) -> int:
    return main([command, data_dir, *args, "--settings", f"{data_dir}/settings.yml"])


def test_daily_run_output_can_be_queried_and_exported(spark, data, tmp_path, capsys):
    assert run("daily", data) == 0
    assert "Non-positive OHLC rows: 1" in capsys.readouterr().out
    assert run("query", data, "table_scan", "--out", str(tmp_path / "out")) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "close"
    ) == [(11.0,)]

    assert run("superseded", data, "--keep", "1") == 0
    assert "versions/core_dim_instrument" in capsys.readouterr().out

    database = Database.in_memory(spark)
    spark.conf.set("spark.barsmith.jdbc.url", database.url)
    try:
        assert run("export", data, "--schema", "gold") == 0
    finally:
        spark.conf.unset("spark.barsmith.jdbc.url")
    assert (
        database.read(
            spark, "gold.core_dim_instrument", schemas.CORE_INSTRUMENTS
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "ingest, copies", [("ingest", 2), ("catch-up", 1), ("stream", 1)]
)
def test_only_plain_ingest_appends_duplicates_on_rerun(spark, data, ingest, copies):
    assert [run(command, data) for command in ("setup", ingest, ingest)] == [0, 0, 0]
    assert spark.read.parquet(f"{data}/raw_stooq_prices.parquet").count() == copies


def test_daily_run_with_new_only_is_idempotent(spark, data, capsys):
    for status in ("loaded", "no_data"):
        assert run("daily", data, "--new-only") == 0
        assert f"|stooq_prices|{status}|" in capsys.readouterr().out.replace(" ", "")
    assert spark.read.parquet(f"{data}/raw_stooq_prices.parquet").count() == 1


def test_derived_tables_reflect_ingested_data(spark, data, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    assert [run("setup", data), run("ingest", data)] == [0, 0]
    for command, expected in [
        (["refresh"], "at refresh 1"),
        (["compact"], "stooq: 1 rows"),
        (["watch", "quotes"], "2024-01-02"),
        (["watch", "failures"], "first_failure"),
    ]:
        assert run(command[0], data, *command[1:], output_dir) == 0
        assert expected in capsys.readouterr().out


def test_rejected_build_returns_nonzero_exit_code(spark, data, capsys):
    write_part(data, schemas.RAW_YAHOO, [{"instrument_id": "AAA", "ingest_seq": 1}])
    assert [run("build", data), run("check", data)] == [1, 0]
    assert "no findings" in capsys.readouterr().out


def test_queries_command_lists_available_queries(capsys):
    assert main(["queries"]) == 0
    assert "golden_prices" in capsys.readouterr().out
