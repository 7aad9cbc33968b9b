import re
from pathlib import Path

from tallyhouse.cli import COMMANDS
from tallyhouse.queries import QUERIES

ROOT = Path(__file__).parents[1]


def test_docs_list_every_query():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert re.findall(r"^- \*\*`(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)


def test_readme_mentions_every_command():
    documented_names = re.findall(
        r"(?:`|tallyhouse )([a-z-]+)", (ROOT / "README.md").read_text(encoding="utf-8")
    )
    assert {command.__name__.replace("_", "-") for command, _ in COMMANDS} <= set(
        documented_names
    )
