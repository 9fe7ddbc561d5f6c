"""The command line parses job arguments."""

import pytest

from taxilake.cli import parse_args


def test_refresh_needs_a_month():
    with pytest.raises(SystemExit):
        parse_args(["refresh", "--landing", "/landing"])


def test_defaults():
    args = parse_args(["refresh", "--landing", "/landing", "--month", "2024-01"])
    assert (args.catalog, args.bronze, args.silver, args.gold) == ("spark_catalog", "bronze", "silver", "gold")
