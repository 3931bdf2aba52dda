"""The pipe-separated reader on hand-written extract files, odd lines included."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from souqstar.schema import SOURCE_TABLES
from souqstar.sources.load import reload_returns, source_load
from souqstar.sources.psv import parse_psv, read_psv, rejected_fields
from souqstar.sources.tables import read_table

ADDRESS_HEADER = "address_id|customer_id|governorate|city|district|postal_code|is_default"


def write(path: str, lines: list[str], bom: bool = False) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = "\r\n".join(lines) + "\r\n"
    with open(path, "wb") as f:
        f.write(("﻿" if bom else "").encode() + text.encode("utf-8"))
    return path


def test_addresses_keep_text_and_reject_bad_lines(spark, tmp_path):
    # Made-up addresses; the district of A2 holds a bare line feed and a comma.
    path = write(
        str(tmp_path / "addresses.psv"),
        [
            ADDRESS_HEADER,
            "A1|C1|Cairo|Cairo|Zone 1, East|01234|1",
            "A2|C1|South Sinai|Dahab|Assalah\nBeach, North|46617|0",
            "A3|C2|Giza|Giza|Dokki|12611",
            "A4|C3|Giza|Giza|Dokki|12611|2",
            "A5|C3|Giza ||Dokki|12611|0",
            "A000000000006|C3|Giza|Giza|Dokki|12611|0",
        ],
        bom=True,
    )
    spec = SOURCE_TABLES["addresses"]
    rows = {r.address_id: r for r in read_psv(spark, path, spec, check_length=True).collect()}
    assert sorted(rows) == ["A1", "A2", "A5"]
    # Text of any length parses; only loads into the declared tables limit it.
    assert sorted(r.address_id for r in read_psv(spark, path, spec).collect()) == ["A000000000006", "A1", "A2", "A5"]
    assert rows["A1"].postal_code == "01234" and rows["A1"].is_default is True
    assert rows["A2"].district == "Assalah\nBeach, North"
    assert rows["A5"].governorate == "Giza " and rows["A5"].city is None
    rejects = sorted((r.line_no, r.column_name, r.reason) for r in rejected_fields(parse_psv(spark, path, spec), "addresses").collect())
    assert rejects == [(3, None, "field_count"), (4, "is_default", "type"), (6, "address_id", "length")]


def test_each_line_is_parsed_once(spark, tmp_path):
    # Made-up addresses; the second line is one field short.
    lines = [ADDRESS_HEADER, "A1|C1|Cairo|Cairo|Zone 1|01234|1", "A2|C1|Giza|Giza|Dokki|12611"]
    spec = SOURCE_TABLES["addresses"]
    rows = read_psv(spark, write(str(tmp_path / "addresses.psv"), lines), spec)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert [r.address_id for r in rows.collect()] == ["A1"]


def test_types_dates_decimals(spark, tmp_path):
    header = "|".join(SOURCE_TABLES["order_headers"].column_names)
    ts = "2024-03-01T10:00:00.000001"
    path = write(
        str(tmp_path / "orders.psv"),
        [
            header,
            f"O1|2024-02-29|C1|A1|Web|Card|Delivered|1|{ts}",
            f"O2|2024-02-30|C1|A1|Web|Card|Delivered|1|{ts}",
            f"O3|2024|C1|A1|Web|Card|Delivered|1|{ts}",
            f"O4|2024-03-01|C1|A1|Web|Card||0|{ts}",
            "O5|2024-03-01|C1|A1|Web|Card|Shipped|0|yesterday",
        ],
    )
    spec = SOURCE_TABLES["order_headers"]
    loaded = {r.order_id: r for r in read_psv(spark, path, spec).collect()}
    assert sorted(loaded) == ["O1", "O4"]
    assert loaded["O1"].order_date == dt.date(2024, 2, 29)
    assert loaded["O1"].ingested_at == dt.datetime(2024, 3, 1, 10, 0, 0, 1)
    assert loaded["O4"].order_status is None
    rejects = sorted((r.line_no, r.column_name, r.reason) for r in rejected_fields(parse_psv(spark, path, spec), "o").collect())
    assert rejects == [(2, "order_date", "type"), (3, "order_date", "type"), (5, "ingested_at", "type")]


def test_decimal_precision_and_format(spark, tmp_path):
    header = "|".join(SOURCE_TABLES["sellers"].column_names)
    path = write(
        str(tmp_path / "sellers.psv"),
        [
            header,
            "S1|Nile Trading, Ltd|Marketplace|2022-01-01|4.50",
            "S2|\"Lotus\" Goods|Retail|2022-03-01|10.00",
            "S3|Delta & Co (Egypt)|Retail|2022-03-01|1,5",
            "S4|Sun|Retail|2022-03-01|",
            "S5|Moon|Retail|2022-03-01|3.125",
        ],
    )
    spec = SOURCE_TABLES["sellers"]
    loaded = {r.seller_id: r for r in read_psv(spark, path, spec).collect()}
    assert sorted(loaded) == ["S1", "S4"]
    assert loaded["S1"].rating == D("4.50") and loaded["S4"].rating is None
    rejects = sorted((r.line_no, r.reason) for r in rejected_fields(parse_psv(spark, path, spec), "s").collect())
    assert rejects == [(2, "precision"), (3, "type"), (5, "precision")]


def test_line_numbers_across_many_splits(spark, tmp_path):
    # A file cut into many small splits still numbers every line exactly.
    header = "|".join(SOURCE_TABLES["categories"].column_names)
    lines = [header] + [f"K{i:04d}|Category {i}" for i in range(1, 3001)]
    bad = [1, *range(7, 3000, 7), 3000]
    for i in bad:
        lines[i] = f"K{i:04d}|too|many"
    path = write(str(tmp_path / "categories.psv"), lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        parsed = parse_psv(spark, path, SOURCE_TABLES["categories"])
        assert parsed.rdd.getNumPartitions() > 5
        rejects = rejected_fields(parsed, "categories").collect()
        assert sorted((r.line_no, r.reason, r.line) for r in rejects) == [(i, "field_count", lines[i]) for i in bad]
        loaded = sorted(r.category_id for r in read_psv(spark, path, SOURCE_TABLES["categories"]).collect())
        assert loaded == [f"K{i:04d}" for i in range(1, 3001) if i not in set(bad)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_part_files_with_headers_of_their_own(spark, tmp_path):
    header = "|".join(SOURCE_TABLES["categories"].column_names)
    folder = tmp_path / "categories.psv"
    write(str(folder / "part-1"), [header, "K1|One", "K2|x|y"], bom=True)
    write(str(folder / "part-2"), [header, "K3|Three", "", header, "K4|a|b"])
    spec = SOURCE_TABLES["categories"]
    assert sorted(r.category_id for r in read_psv(spark, str(folder), spec).collect()) == ["K1", "K3"]
    rejects = rejected_fields(parse_psv(spark, str(folder), spec), "categories").collect()
    assert sorted((r.line, r.line_no) for r in rejects) == [("", 2), ("K2|x|y", 2), ("K4|a|b", 4)]


def test_part_files_with_one_header(spark, tmp_path):
    # The second part is larger, so Spark reads it before the one with the header.
    folder = tmp_path / "one header" / "categories.psv"
    lines = [f"K{i}|Category {i}" for i in range(1, 200)]
    lines[150] = "K151|x|y"
    write(str(folder / "part-0"), ["|".join(SOURCE_TABLES["categories"].column_names)])
    write(str(folder / "part-1"), lines[:149])
    write(str(folder / "part-2"), lines[149:])
    parsed = parse_psv(spark, str(folder), SOURCE_TABLES["categories"])
    assert parsed.where("size(_errors) = 0").count() == 198
    assert [(r.line_no, r.line) for r in rejected_fields(parsed, "categories").collect()] == [(151, "K151|x|y")]


def test_reading_is_one_pass_without_join_or_shuffle(spark, tmp_path):
    path = write(str(tmp_path / "addresses.psv"), [ADDRESS_HEADER, "A1|C1|Cairo|Cairo|Zone 1|01234|1"])
    plan = read_psv(spark, path, SOURCE_TABLES["addresses"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_empty_extract(spark, tmp_path):
    for name, text in {"nothing": "", "header": ADDRESS_HEADER + "\r\n"}.items():
        path = tmp_path / f"{name}.psv"
        path.write_bytes(text.encode())
        assert read_psv(spark, str(path), SOURCE_TABLES["addresses"]).count() == 0


def _write_all(extract_dir, returns_lines):
    """Tiny made-up extracts of all twelve tables."""
    base = {name: ["|".join(spec.column_names)] for name, spec in SOURCE_TABLES.items()}
    ts = "2024-03-01T10:00:00.000000"
    base["categories"] += ["K1|Electronics"]
    base["subcategories"] += ["B1|K1|Screens"]
    base["customers"] += [f"C1|Mona|Adel|F|01000000001|c1@example.com|2023-05-01|1|1990|Consumer|{ts}"]
    base["addresses"] += ["A1|C1|Cairo|Cairo|Zone 1|01234|1"]
    base["sellers"] += ["S1|Nile|Marketplace|2022-01-01|4.50", "S2|Bad|Retail|2022-01-01|10.00"]
    base["products"] += ["P1|SKU-1|Monitor|Acme|B1|S1|60.00|100.00|1|24"]
    base["order_headers"] += [f"O1|2024-02-27|C1|A1|Web|Card|Delivered|1|{ts}"]
    base["order_items"] += [f"I1|O1|P1|2|90.00|10.00|Fulfilled|{ts}"]
    base["order_totals"] += ["O1|180.00|20.00|0.14|25.20|225.20"]
    base["payments"] += [f"Y1|O1|Card|2024-02-27|Paid||{ts}"]
    base["shipments"] += [f"H1|O1|Swift|2024-02-28|2024-03-01|Delivered|{ts}"]
    base["item_returns"] += returns_lines
    for name, lines in base.items():
        write(os.path.join(extract_dir, f"{name}.psv"), lines)


def test_source_load_counts_and_repair(spark, tmp_path):
    extracts, out = str(tmp_path / "in"), str(tmp_path / "out")
    ts = "2024-03-05T10:00:00.000000"
    _write_all(extracts, [f"R1|I1|2024-03-05|Damaged|90.00|Refunded|{ts}", f"R2|I1||Damaged||Pending|{ts}"])
    counts = {r.table: (r.rows_read, r.rows_rejected, r.rows_loaded) for r in source_load(spark, extracts, out).collect()}
    assert counts["sellers"] == (2, 1, 1)
    assert counts["item_returns"] == (2, 0, 2)
    returns = {r.return_id: r for r in read_table(spark, out, "item_returns").collect()}
    assert returns["R2"].refund_amount_egp == D("0.00") and returns["R2"].return_date is None
    again = {r.table: r.rows_loaded for r in source_load(spark, extracts, out).collect()}
    assert again == {k: v[2] for k, v in counts.items()}
    assert len(counts) == 12


def test_returns_reload_dedups_and_replaces(spark, tmp_path):
    extracts, out = str(tmp_path / "in"), str(tmp_path / "out")
    ts = "2024-03-05T10:00:00.000000"
    line = f"R1|I1|2024-03-05|Damaged||Refunded|{ts}"
    _write_all(extracts, [line])
    source_load(spark, extracts, out).collect()
    before = read_table(spark, out, "order_headers").count()
    write(os.path.join(extracts, "item_returns.psv"), ["|".join(SOURCE_TABLES["item_returns"].column_names), line, line])
    for _ in range(2):
        row = reload_returns(spark, os.path.join(extracts, "item_returns.psv"), out).first()
        assert (row.returns_loaded, row.refunds_filled) == (1, 1)
    assert read_table(spark, out, "item_returns").where("refund_amount_egp is null").count() == 0
    assert read_table(spark, out, "order_headers").count() == before
