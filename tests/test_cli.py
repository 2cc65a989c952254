"""The command line lists every job and refuses unknown ones."""

from tripyard.__main__ import available_jobs, main


def test_list_jobs(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert listed == sorted(available_jobs()) and "daily_trends" in listed


def test_unknown_job_is_refused(capsys):
    assert main(["no_such_job", "/nowhere"]) == 2
