from restock.__main__ import JOBS, main


def test_cli_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "planning.replenishment_report" in listed
