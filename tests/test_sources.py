"""Tests for the hit file readers. The data is synthetic and most is intentionally malformed."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import substring_index

from tests.support import make_hit, sort_rows, collect_sorted_rows, write_log
from touchledger.jobs.quarantine import ACCEPTED, QUARANTINE, validate_feed
from touchledger.sources.exports import read_exports
from touchledger.sources.feeds import (
    read_feed,
    read_feed_records,
    read_multiline_feed,
    read_numbered_feed,
)
from touchledger.sources.tables import HIT_COLUMNS

HEADER = "\t".join(HIT_COLUMNS)


def pad_fields(fields: list[str]) -> list[str | None]:
    return [field or None for field in (fields + [""] * 12)[:12]]


def random_feed_line(rng: random.Random) -> str:
    def random_text(tokens: list[str]) -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    def unclosed_quoted_field() -> str:
        return '"' + random_text(["a", " ", "\t", '""', "\\", ","])

    def unquoted_field() -> str:
        return random_text(["a", " ", '"', "\\", "#", "é"]).lstrip('"')

    fields = [
        rng.choice([unquoted_field(), unclosed_quoted_field() + '"'])
        for _ in range(rng.choice([1, 3, 12, 14]))
    ]
    return "\t".join(fields + [unclosed_quoted_field()] * (rng.random() < 0.3))


def test_feed_parsing_matches_csv_module(any_spark, tmp_path):
    rng = random.Random(0)
    lines = [random_feed_line(rng) for _ in range(3000)]
    line_endings = ["\n", "\r\n", "\r", "\n\n", "\n \t \n"]
    content = "".join(
        line + rng.choice(line_endings) for line in ["", "any header", *lines]
    )
    (tmp_path / "feed.tsv").write_bytes(content.encode())

    records = [
        next(csv.reader([line], delimiter="\t")) for line in lines if line.strip(" \t")
    ]
    expected = [
        ("feed.tsv", n, *pad_fields(fields)) for n, fields in enumerate(records, 1)
    ]
    assert collect_sorted_rows(read_feed_records(any_spark, str(tmp_path))) == expected


def test_feed_readers_match_except_for_trailing_opening_quote(spark, tmp_path):
    rng = random.Random(0)
    lines = [HEADER, *(random_feed_line(rng) for _ in range(3000))]
    (tmp_path / "feed.tsv").write_text("\n".join(lines), encoding="utf-8")
    feed_rows = (
        read_feed(spark, str(tmp_path))
        .orderBy("hit_seq")
        .select(*HIT_COLUMNS)
        .collect()
    )
    records_df = (
        read_feed_records(spark, str(tmp_path))
        .orderBy("record_no")
        .select(*HIT_COLUMNS)
    )
    field_pairs = {
        pair
        for rows in zip(feed_rows, records_df.collect(), strict=True)
        for pair in zip(*rows)
    }
    assert {(a, b) for a, b in field_pairs if a != b} <= {('"', None)}


def test_folder_is_read_in_file_name_and_line_order(any_spark, tmp_path):
    folder = tmp_path / "in [1] é%20"
    names = ["a b.tsv", "a!.tsv", "a%41.tsv", "a+.tsv", "day=2/x.tsv", "z.tsv", "é.tsv"]
    for name in names:
        write_log(
            folder / name, [make_hit(n, pagename=f"{name} {n}") for n in range(500)]
        )
    write_log(folder / "empty.tsv", [])
    expected = [f"{name} {n}" for name in names for n in range(500)]

    ordered_rows = read_feed(any_spark, str(folder)).orderBy("hit_seq").collect()
    assert [row.pagename for row in ordered_rows] == expected
    assert sorted({row.hit_seq.file_name for row in ordered_rows}) == names
    numbered = read_numbered_feed(any_spark, str(folder)).select("hit_seq", "pagename")
    assert collect_sorted_rows(numbered) == list(enumerate(expected, 1))


def test_glob_selects_matching_files(spark, tmp_path):
    for name in ("jan/a.tsv", "jan/notes.txt", "feb/a.tsv"):
        write_log(tmp_path / name, [make_hit(0)])
    names = read_feed_records(spark, f"{tmp_path}/*/*.tsv").select("file_name")
    assert collect_sorted_rows(names) == [("feb/a.tsv",), ("jan/a.tsv",)]
    with pytest.raises(FileNotFoundError):
        read_feed(spark, f"{tmp_path}/*.csv")


def test_reads_gzip_feed_with_custom_delimiter(spark, tmp_path):
    path = tmp_path / "feed.csv.gz"
    path.write_bytes(gzip.compress(b'header\n1,"x,y"\n'))
    df = read_feed_records(spark, path.as_uri(), delimiter=",")
    assert collect_sorted_rows(df) == [("feed.csv.gz", 1, *pad_fields(["1", "x,y"]))]


def test_multiline_feed_preserves_quoted_newlines(spark, tmp_path):
    path = write_log(
        tmp_path / "feed.tsv",
        [make_hit(0, user_agent='"two\nlines"'), make_hit(1, ip="b")],
    )
    hits = (
        read_multiline_feed(spark, str(path))
        .orderBy("hit_seq")
        .select("user_agent", "ip")
    )
    assert hits.collect() == [("two\nlines", "192.0.2.1"), (None, "b")]
    assert read_feed(spark, str(path)).count() == 3


def test_export_parsing_matches_csv_module(any_spark, tmp_path):
    rng = random.Random(1)
    tokens = [b"a", b"b", b" ", b"\t", b"\t", b"\t", b'"', b'""', b'\t"', b"\n", b"\n"]
    tokens += [
        b"\r\n",
        b"\r",
        b"\\",
        b"\xc3\xa9",
        b"\xe9",
        b"\xf0\x9f",
        b"\xed\xa0\x80",
        b"\x80",
    ]
    headers = [
        b'\n"ip"\treferrer\tnote\tip',
        b"IP\tpagename\t\tevent_list \tgeo_city",
        HEADER.encode(),
    ]
    expected = []
    for file_no, header in enumerate(headers):
        content = header + b"\n" + b"".join(rng.choices(tokens, k=20_000)) + b'x"x\n'
        (tmp_path / f"{file_no}.tsv").write_bytes(content)
        text = io.TextIOWrapper(io.BytesIO(content), "utf-8", "replace")
        columns, *records = filter(None, csv.reader(text, dialect="excel-tab"))
        for record_no, fields in enumerate(records, 1):
            record = dict(zip(columns, fields + [""] * len(columns), strict=False))
            values = (record.get(name) or None for name in HIT_COLUMNS)
            expected.append((f"{file_no}.tsv", record_no, *values))

    df = read_exports(any_spark, [str(tmp_path)])
    assert collect_sorted_rows(
        df.withColumn("file", substring_index("file", "/", -1))
    ) == sort_rows(expected)


def test_reads_export_with_bom_blank_lines_and_unclosed_quote(any_spark, tmp_path):
    unclosed_value = "b\n\n" * 5000
    content = "ip" + "\n" * 500 + "a\n" * 5000 + '"' + unclosed_value
    (tmp_path / "log.tsv").write_text(content, encoding="utf-8-sig")
    ips_df = read_exports(any_spark, [str(tmp_path)]).select("record_no", "ip")
    assert collect_sorted_rows(ips_df) == list(
        enumerate(["a"] * 5000 + [unclosed_value], 1)
    )


def test_no_newline_is_appended_when_file_ends_inside_quotes(any_spark, tmp_path):
    endings = {"a": "open", "b": "open\n", "c.gz": "open", "d.gz": "open\n"}
    endings["e"] = "x\n" * 9000 + "y"
    for name, ending in endings.items():
        content = f'ip\n"{ending}'.encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    hits = read_exports(any_spark, [str(tmp_path)])
    assert (
        dict(hits.select(substring_index("file", "/", -1), "ip").collect()) == endings
    )


def test_reads_gzip_export(spark, tmp_path):
    (tmp_path / "log.tsv.gz").write_bytes(gzip.compress(b'ip\n"a\nb"\nc\n'))
    hits = read_exports(spark, [str(tmp_path)])
    assert collect_sorted_rows(hits.select("record_no", "ip")) == [
        (1, "a\nb"),
        (2, "c"),
    ]


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_feed(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_exports(spark, [str(tmp_path / "nowhere")])


def test_every_record_is_accepted_or_quarantined(any_spark, tmp_path):
    empty_fields = "\t" * 8
    reasons = {
        '1\t\t"a\t""b"""\t10.0.0.1' + empty_fields: None,
        HEADER: "repeated_header",
        '1\t\t"open\t10.0.0.1' + empty_fields: "bad_quote",
        '1\t\t"a"b\t10.0.0.1' + empty_fields: "bad_quote",
        "collector restarted": "too_few_fields",
        "1\t\t\t10.0.0.1\t" + empty_fields: "too_many_fields",
        "1736121600000\t\t\t" + empty_fields: "bad_time",
        '1\t\ta"b\t"\xa0"' + empty_fields: "blank_ip",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.tsv").write_text(
        "\n \n".join(["", HEADER, *reasons]), encoding="utf-8"
    )

    tables = validate_feed(any_spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(tables.read(ACCEPTED)) == [
        tuple(pad_fields(["1", "", 'a\t"b"', "10.0.0.1"]))
    ]
    assert collect_sorted_rows(tables.read(QUARANTINE)) == [
        ("a.tsv", n, reason, line)
        for n, (line, reason) in enumerate(reasons.items(), 1)
        if reason
    ]
