"""Test that the CLI passes stores and typed options to jobs."""

import re
from datetime import date
from fractions import Fraction

import pytest

from tests.support import collect_sorted_rows, shop
from tillwise import cli
from tillwise.sources.schemas import InputError
from tillwise.sources.stores import FolderStore, TableExistsError


def parse_cli_args(*args):
    return cli.build_parser().parse_args([str(arg) for arg in args])


def test_option_types_are_inferred_from_job():
    assert parse_cli_args(
        "segment_spend_per_payer", "--source", "a", "--cities", "010", "755"
    ).cities == [10, 755]
    assert parse_cli_args(
        "october_restatement", "--source", "a", "--last-day", "2016-10-15"
    ).last_day == date(2016, 10, 15)
    assert parse_cli_args(
        "shop_trade_areas", "--source", "a", "--min-similarity", "0.2"
    ).min_similarity == Fraction(1, 5)
    assert (
        parse_cli_args(
            "stream_daily_views", "--source", "a", "--target", "b"
        ).poll_seconds
        is None
    )


@pytest.mark.parametrize(
    "words", [("one_shop_views", "--source", "a", "--shop-id", "1 OR 1=1")]
)
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit) as exc_info:
        parse_cli_args(*words)
    assert exc_info.value.code == 2


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([job, "--help"])
        assert "--source" in capsys.readouterr().out
    assert all(job in parser.format_help() for job in cli.JOBS)


def test_publishes_query_result_under_job_name(spark, awkward, tmp_path):
    args = (
        "one_shop_views",
        "--source",
        awkward,
        "--target",
        tmp_path,
        "--shop-id",
        5,
        "--mode",
        "error",
    )
    cli.run(spark, parse_cli_args(*args))
    assert set(
        collect_sorted_rows(
            FolderStore(spark, tmp_path).read("one_shop_views"), "shop_id"
        )
    ) == {(5,)}
    with pytest.raises(TableExistsError):
        cli.run(spark, parse_cli_args(*args))
