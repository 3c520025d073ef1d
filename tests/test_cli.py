import pytest

from hypsomap.cli import main


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("hypsomap.cli.create_session", lambda name: spark)


def test_passes_options_to_job_and_omits_images_from_stdout(odd_tables, capsys):
    main(
        [
            "get-tile",
            "--data",
            odd_tables,
            "--layer",
            "mosaic",
            "--z",
            "0",
            "--y",
            "-1",
            "--x",
            "-3",
        ]
    )
    stdout = capsys.readouterr().out
    assert "0/-1/-3" in stdout and "png" not in stdout


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["get-tile"], "reads stored_tiles"),
        (["build-pyramid", "--data", "x"], "--output"),
    ],
)
def test_missing_path_exits_with_usage_error(arguments, complaint, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert complaint in capsys.readouterr().err.splitlines()[-1]
