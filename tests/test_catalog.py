"""Check that the CLI lists every query and report, and that every query is documented."""

from pathlib import Path

from innmart.catalog import all_queries, star_reports
from innmart.cli import main


def test_cli_lists_every_query_and_report(capsys):
    main(["list"])
    listed_names = [
        line.split(":")[0].split()[1] for line in capsys.readouterr().out.splitlines()
    ]
    assert listed_names == [*all_queries(), *star_reports()]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []
