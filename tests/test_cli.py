"""End-to-end CLI tests, from raw files to the national export. All records are synthetic."""

import json
from pathlib import Path

import pytest

from license_atlas import cli
from license_atlas.profiles import REGISTRY
from tests.support import data_dir, table

DOWNLOADS = {
    "Barbers": "03,BB,ROE AL,,,7 N Peña Dr,Apt 2,,MIAMI,FL,33101,1,1,C,A\n",
    "practitioners": 'NAME,LICENSE SUBTYPE,LICENSE TYPE\n"DOE, JANE",OP,Cosmo Operator\n',
    "registry": ",".join(REGISTRY.header_names) + "\nDOE JANE,9 Elm,WACO,76701\n",
}
GEOCODER_ARGS = ["--batch-url", "https://geocoder.example/batch"]


@pytest.fixture
def landed(tmp_path, monkeypatch):
    """Write one day of downloads, stub the batch geocoder and return the matching CLI arguments."""

    def stub_batch_client(payload, time_limit_s):
        return 200, '0,,Match,,,"{}"'.format(
            "-80.5,26.5" if ",FL," in payload else "-97.5,31.5"
        )

    monkeypatch.setattr(cli, "BatchUploadClient", lambda url: stub_batch_client)
    for feed, content in DOWNLOADS.items():
        path = tmp_path / "landed" / "2025-03-03" / feed / "extract.csv"
        path.parent.mkdir(parents=True)
        path.write_text(content, encoding="latin-1")
    return ["--landed", str(tmp_path / "landed"), "--day", "2025-03-03"]


def test_backfills_daily_partitions_from_downloads(spark, landed, tmp_path, out):
    data_args = ["--data", str(tmp_path / "tables")]
    assert cli.main(["land", *landed[:2], *data_args]) == 0
    assert cli.main(["rebuild-days", *data_args, "--out", out]) == 0
    partitions = Path(out).glob("gold_by_day/*/fetch_day=2025-03-03/source_state=*")
    assert sorted(path.name for path in partitions) == [
        "source_state=FL",
        "source_state=TX",
    ]


def test_query_command_writes_result(spark, out, capsys):
    assert (
        cli.main(
            ["query", "audit_funnel_fl", "--data", data_dir("sf0.001"), "--out", out]
        )
        == 0
    )
    assert "raw_rows" in capsys.readouterr().out
    assert cli.main(["folders", f"{out}/results/audit_funnel_fl"]) == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 1


def test_missing_input_or_config_returns_error_exit_code(spark, landed, out):
    assert cli.main(["map", "TX", *GEOCODER_ARGS, "--out", out]) == 1
    assert cli.main(["gold", "FL", *landed, "--to-database", "--out", out]) == 1
    assert not Path(out).exists()
