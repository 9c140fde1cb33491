import pytest

from staymix import cli
from staymix.jobs import get_all_jobs


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(command.split())


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
