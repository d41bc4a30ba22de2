"""The command-line runner finds every job, and every job says what it returns."""

from tillroll.__main__ import available_jobs, main


def test_every_job_is_listed_and_documented(capsys):
    jobs = available_jobs()
    assert len(jobs) >= 100
    assert all(fn.__doc__ and fn.__doc__.strip() for fn in jobs.values())
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs)
