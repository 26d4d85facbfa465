"""The command line runs a job over a landing folder."""

from loanstar.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "default_rate_by_credit_band" in out
    assert len(jobs()) > 50


def test_runs_a_job_with_parameters_into_a_folder(spark, small_dir, tmp_path):
    target = str(tmp_path / "search")
    assert main(["search_loans", "--landed", small_dir, "--param", "vintage=2019", "--out", target]) == 0
    rows = spark.read.parquet(target).collect()
    assert rows and {r.vintage_year for r in rows} == {2019}


def test_parameter_values_are_typed():
    from loanstar.__main__ import _value

    assert _value("2019") == 2019
    assert _value("2018,2019") == [2018, 2019]
    assert _value("CA") == "CA"
    assert str(_value("2024-12-01")) == "2024-12-01"


def test_text_parameters_stay_text():
    from loanstar.__main__ import jobs, parameters

    assert parameters(jobs()["loan_history"], ["loan_id=0012"]) == {"loan_id": "0012"}
    assert parameters(jobs()["stage_originations"], ["vintages=2018,2019"]) == {"vintages": [2018, 2019]}
