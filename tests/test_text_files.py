"""CSV and JSON columns are resolved by name, and schema mismatches are rejected before anything is written."""

import json

import pytest

from tests.support import collect_sorted_rows
from tillwise.jobs import streams
from tillwise.sources.marketplace import Marketplace
from tillwise.sources.schemas import InputError
from tillwise.sources.stores import FolderStore

SHOP = {
    "shop_id": 1,
    "city_code": "010",
    "city_name": "城",
    "per_pay": 10,
    "score": 3,
    "cate_3_code": 1,
    "cate_3_name": "茶",
}
SHOP_WITHOUT_PRICE = {name: value for name, value in SHOP.items() if name != "per_pay"}


def csv_text(row: dict, header: bool = True) -> str:
    return "".join(
        ",".join(map(str, line)) + "\n" for line in [row, row.values()][not header :]
    )


@pytest.mark.parametrize("options", [{}, {"header": "true"}])
def test_csv_columns_resolve_by_name_ignoring_order_and_case(spark, tmp_path, options):
    reordered = {"note": "x"} | {
        name.upper(): value for name, value in reversed(SHOP.items())
    }
    (tmp_path / "shop_info.csv").write_text(csv_text(reordered), encoding="utf-8")
    assert collect_sorted_rows(
        Marketplace(FolderStore(spark, tmp_path, "csv", **options)).shops
    ) == [tuple(SHOP.values())]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "user_pay").mkdir()
    (tmp_path / "user_pay" / "a.csv").write_text("user_id,shop_id,time_stamp\n1,2,\n")
    (tmp_path / "user_pay" / "b.csv").write_text("shop_id,user_id,time_stamp\n2,1,\n")
    with pytest.raises(InputError, match="header does not conform"):
        streams.stream_unique_payments(spark, FolderStore(spark, tmp_path, "csv"))


@pytest.mark.parametrize(
    "file_format, write", [("csv", csv_text), ("json", json.dumps)]
)
def test_parse_text_converts_malformed_value_to_null(
    spark, tmp_path, file_format, write
):
    (tmp_path / f"shop_info.{file_format}").write_text(
        write(SHOP | {"per_pay": "ten"}), encoding="utf-8"
    )
    data = Marketplace(FolderStore(spark, tmp_path, file_format), parse_text=True)
    assert collect_sorted_rows(data.shops) == [
        tuple((SHOP | {"per_pay": None}).values())
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_reads_empty_file_as_empty_table(spark, tmp_path, file_format):
    (tmp_path / f"user_pay.{file_format}").touch()
    assert (
        collect_sorted_rows(
            Marketplace(FolderStore(spark, tmp_path, file_format)).payments
        )
        == []
    )
