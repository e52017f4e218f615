"""The command line lists every job and runs one."""

from docnest import cli


def test_every_job_is_listed_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.available_jobs())
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_result(spark, small_dir, tmp_dir):
    out = f"{tmp_dir}/top"
    assert cli.main(["run", "top_courses", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_unknown_job(capsys):
    assert cli.main(["run", "no_such_job", "--tables", "."]) == 2
