from arenalytics.__main__ import main
from arenalytics.plans import matches
from arenalytics.session import fresh_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) >= 90
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_run_saves_result(spark, small_lake, capsys):
    target = fresh_dir(spark, "cli-test")
    assert main(["run", "matches_by_status", "--lake", small_lake, "--save", target]) == 0
    assert "rows written" in capsys.readouterr().out
    saved = spark.read.parquet(target)
    assert saved.exceptAll(matches.matches_by_status(spark, small_lake)).count() == 0
