from clickloom.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"top_categories", "page_conversion", "word_count", "run_all_reports"} <= set(listed)


def test_every_job_says_what_it_does():
    import inspect

    from clickloom import jobs

    undocumented = [name for name in job_names() if not (inspect.getdoc(getattr(jobs, name)) or "").strip()]
    assert undocumented == []
