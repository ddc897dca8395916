"""The command line runs the daily job once per date and writes weekly results."""

import json

from cohortscope.__main__ import main


def test_daily_twice_then_weekly(spark, data_dir, tmp_path, capsys):
    args = ["--sources", str(data_dir / "sf0.001"), "--store", str(tmp_path / "store")]
    assert main(["daily", "20241125", *args]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert main(["daily", "2024-11-25", *args]) == 0
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["rows"] > 0 and second["rows"] == 0
    assert main(["weekly", "2024-11-25", "2024-11-25", "--store", str(tmp_path / "store")]) == 0
    weekly = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert 0 < weekly["rows"] <= first["rows"]
