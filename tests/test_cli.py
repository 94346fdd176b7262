"""The command-line entry point."""

import pytest

from voxflow import cli


def test_parser_requires_paths():
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["route", "--input", "x"])
    args = cli.parser().parse_args(["route", "--input", "in", "--output", "out", "--on-error", "fail"])
    assert (args.command, args.on_error) == ("route", "fail")
