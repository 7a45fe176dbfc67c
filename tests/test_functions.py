"""Edge-case and boundary-value tests for column expressions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tenantframe.functions import clock, numbers, text
from tenantframe.session import create_small_dataframe


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_version_bytes_decode_as_signed_big_endian_integers(frame):
    expected = [2046, 2047, 2049, -1, 2**31, 2**63 - 1, -(2**63)]
    df = frame("raw binary", *[(n.to_bytes(8, signed=True),) for n in expected])
    decoded = numbers.bytes_to_long("raw")
    assert values(df, decoded) == expected
    assert values(df, numbers.long_to_hex(decoded)) == values(df, F.hex("raw"))
    assert values(df, numbers.low_int(decoded)) == [
        2046,
        2047,
        2049,
        -1,
        -(2**31),
        -1,
        0,
    ]


def test_version_bytes_of_wrong_length_decode_to_null(frame):
    df = frame("raw binary", (b"",), (b"1234567",), (b"123456789",), (None,))
    assert values(df, numbers.bytes_to_long("raw")) == [None] * 4


def test_integer_expressions_do_not_overflow(frame):
    df = frame("n bigint", (-(2**63),), (-(2**31),), (-32768,), (None,))
    assert values(df, numbers.abs_remainder("n", 32767)) == [2**63 % 32767, 2, 1, None]
    assert values(df, numbers.try_narrow_cast("n", "smallint")) == [
        None,
        None,
        -32768,
        None,
    ]


def test_coalesce_zero_preserves_type_and_is_non_nullable(frame):
    field = frame("n smallint", (None,)).select(numbers.coalesce_zero("n")).schema[0]
    assert (field.dataType.simpleString(), field.nullable) == ("smallint", False)


def test_excess_over_quota_handles_zero_negative_and_null_quotas(frame):
    df = frame("made bigint, quota int", (5, 3), (5, 5), (5, 0), (5, -2), (5, None))
    assert values(df, numbers.excess_over_quota("made", "quota")) == [2, 0, 5, 5, 0]


def test_text_expressions(frame):
    df = frame("t string", ("A]É",), ("",), (None,))
    assert values(df, text.ascii_lower("t")) == ["a]É", "", None]
    assert values(df, text.quote_identifier("t")) == ["[A]]É]", "[]", None]
    assert values(df, text.fill_template("<{t}{end}", end=lit(">"))) == [
        "<A]É>",
        "<>",
        "<>",
    ]
    assert values(df, text.default_if_empty("t", lit("-"))) == ["A]É", "-", "-"]


@pytest.mark.parametrize(
    ("path", "wildcard", "matches"),
    [
        ("a/b/C.HTML", "*.html", True),
        ("a.html\n", "*.html", False),
        ("axhtml", "*.html", False),
        ("xlayouts", "*_layouts*", False),
        ("a (1)+.md", "? (?)+.md", True),
        ("É", "é", False),
    ],
)
def test_wildcard_matching(frame, path, wildcard, matches):
    assert values(frame("t string", (path,)), text.matches_wildcard("t", wildcard)) == [
        matches
    ]


@pytest.mark.parametrize(
    "moment",
    [datetime(2024, 3, 10, 2, 30, 59, 999999), datetime(1969, 12, 31, 23, 59, 1)],
)
def test_time_arithmetic_ignores_session_time_zone(strained, moment):
    df = create_small_dataframe(strained, [(moment,)], "t timestamp_ntz")
    assert values(df, clock.floor_time("t", clock.MINUTE_MICROS)) == [
        moment.replace(second=0, microsecond=0)
    ]
    assert values(df, clock.micros_to_timestamp(clock.epoch_micros("t"))) == [moment]


def test_timestamp_literals_are_utc(strained):
    df = strained.range(1)
    assert values(df, clock.utc_timestamp_literal("2024-03-10T04:30+02:00")) == [
        datetime(2024, 3, 10, 2, 30)
    ]
    assert abs(
        values(df, clock.utc_timestamp_literal())[0].replace(tzinfo=UTC)
        - datetime.now(UTC)
    ) < timedelta(minutes=5)


def test_dates_are_formatted_without_zero_padding(frame):
    assert values(frame("d date", (date(2023, 3, 5),)), clock.format_date("d")) == [
        "5 March 2023"
    ]
