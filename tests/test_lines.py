"""Test line parsing and landing. All input lines are synthetic, and most are deliberately malformed."""

import csv
import io
import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    TimestampNTZType,
)

from tests.support import assert_rows_equal, make_df
from vaultweave import MetadataError, Stage
from vaultweave.plans.landing import LandingZone
from vaultweave.sources.lines import CsvLines, Field, JsonLines

ID = Field("id", LongType(), reject_as="key", required=True)


def lines(bodies):
    return make_df("body string", [(body,) for body in bodies])


def assert_reject_reasons(line_format, expected):
    parsed_df = line_format.parse(
        lines(body for bodies in expected.values() for body in bodies)
    )
    assert_rows_equal(
        parsed_df.select("reject_reason", "body"),
        [(reason, body) for reason in expected for body in expected[reason]],
    )


def test_json_line_must_be_exactly_one_object():
    non_objects = [None, "", " ", "null", "1", '"x"', "[]", '[{"id":1}]', "timed out"]
    malformed = [
        '{"id":1',
        '{"id":1,}',
        "{'id':1}",
        "{id:1}",
        '{"id":01}',
        '{"id":1,"x":NaN}',
        '{"id":1,"x":"a\tb"}',
    ]
    trailing_data = [
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        '{"id":1},{"_end_of_line":"0"}]}',
    ]
    valid = [
        '{"id":1}',
        ' {"id": -0}\r',
        '{\n"id":1}',
        '{"id":1,"x":1,"x":[{}]}',
        '{"id":9223372036854775807}',
    ]
    malformed_values = [
        '{"id":1,"text":"\t}',
        '{"id":1,"text":"\\u"}',
        '{"id":1,"text":{"\\u","a":1}}',
    ]
    line_format = JsonLines([ID, Field("text")])
    assert_reject_reasons(
        line_format,
        {
            "syntax": non_objects + malformed + malformed_values + trailing_data,
            None: valid,
        },
    )


def test_json_id_must_be_64_bit_integer():
    invalid_ids = [
        "null",
        '"1"',
        "1.0",
        "1e2",
        "true",
        "[1]",
        "9223372036854775808",
        "9" * 50,
    ]
    assert_reject_reasons(
        JsonLines([ID]),
        {"key": ["{}", '{"ID":1}', *(f'{{"id":{value}}}' for value in invalid_ids)]},
    )


def test_json_timestamp_must_be_valid_and_match_exact_format():
    line_format = JsonLines(
        [Field("at", TimestampNTZType(), reject_as="time", required=True)]
    )
    invalid_timestamps = [
        "2025-02-30T10:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:60",
        "0000-01-01T00:00:00",
        "",
    ]
    invalid_timestamps += [
        "2025-01-01 10:00:00",
        "2025-01-01T10:00:00Z",
        "2025-1-1T10:00:00",
        "2025-01-01T10:00:00\\n",
    ]
    assert_reject_reasons(
        line_format,
        {
            "time": [
                "{}",
                '{"at":20250101}',
                *(f'{{"at":"{text}"}}' for text in invalid_timestamps),
            ]
        },
    )
    assert line_format.parse(
        lines(['{"at":"2025-03-09T02:30:00"}'])
    ).first().at == datetime(2025, 3, 9, 2, 30)


def test_optional_json_fields_are_null_on_type_mismatch():
    fields = [
        Field("text"),
        Field("flag", BooleanType()),
        Field("city", path="address.city"),
    ]
    expected = {
        '{"text":" \\u00d1\\"","flag":false,"address":{"city":""}}': (' Ñ"', False, ""),
        '{"text":5,"flag":"true","address":{"city":["x"]}}': (None, None, None),
        '{"text":{"a":"b"},"flag":1,"address":"Ulm"}': (None, None, None),
        '{"text":null,"address":{"CITY":"Ulm"}}': (None, None, None),
    }
    assert_rows_equal(
        JsonLines(fields).parse(lines(expected)),
        [(body, *values, None) for body, values in expected.items()],
    )


def test_json_numbers_parse_as_decimals_only_without_precision_loss():
    line_format = JsonLines([Field("sum", DecimalType(5, 2), reject_as="amount")])
    assert_reject_reasons(
        line_format,
        {
            None: ['{"sum":1.5}', '{"sum":-7}', "{}"],
            "amount": ['{"sum":1.005}', '{"sum":"1"}'],
        },
    )


def test_csv_reject_reason_is_first_failed_check():
    line_format = CsvLines(
        [ID, Field("amount", DecimalType(18, 2), reject_as="amount"), Field("note")]
    )
    assert_reject_reasons(
        line_format,
        {
            "fields": [
                None,
                "",
                "1,2",
                "1,2,3,4",
                '1,2,"open',
                '1,2,"closed"late',
                'x,"2,3',
            ],
            "key": [",x,", '"",2,', " 1,2,", "1\n,2,", "٣,2,"],
            "amount": [
                "1,1.,",
                "1,.5,",
                "1,1.234,",
                "1,+1,",
                "1,1e3,",
                f"1,{'9' * 17},",
            ],
            None: ["1,,", '"1","",x', '1,-0.5,say "hi', f"1,{'9' * 16}.99,"],
        },
    )
    parsed_df = line_format.parse(lines(["id,amount,note", "007,12.5, x "]))
    assert_rows_equal(parsed_df.drop("body"), [(7, Decimal("12.50"), " x ", None)])


def test_csv_fields_round_trip():
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\n\\倉📦', k=rng.randrange(5))) for _ in "ab"]
        for _ in range(300)
    ]
    records.append(['"x,' * 30_000, "y" * 100_000])

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    parsed_df = CsvLines([Field("one"), Field("two")]).parse(
        lines(map(to_csv_line, records))
    )
    assert_rows_equal(
        parsed_df.drop("body"),
        [(first or None, second or None, None) for first, second in records],
    )


@pytest.mark.parametrize("options", [{"data_type": DoubleType()}, {"required": True}])
def test_field_rejects_unsupported_validation_options(options):
    with pytest.raises(MetadataError):
        Field("x", **options)


def test_retry_after_partial_load_stages_or_quarantines_each_line_exactly_once(
    spark, tmp_path
):
    batch_df = lines(['{"id":1}', '{"id":1}', "{}", None])
    invalid_stage = Stage(name="stg", source="feed", derived={"x": "missing"})
    with pytest.raises(MetadataError):
        LandingZone(spark, str(tmp_path), JsonLines([ID]), invalid_stage).load(
            batch_df, "monday"
        )

    landing = LandingZone(
        spark,
        str(tmp_path),
        JsonLines([ID]),
        Stage(name="stg", source="feed", ghost=False),
    )
    landing.load(batch_df, "monday")
    assert_rows_equal(landing.staged.read(), [(1,), (1,)])
    assert_rows_equal(landing.quarantine.read(), [("{}", "key"), (None, "syntax")])


def test_incremental_load_ingests_only_new_lines(spark, tmp_path):
    numbered_lines = list(enumerate(['{"id":1}', "{}", '{"id":1}', "{"]))
    landing = LandingZone(
        spark,
        str(tmp_path),
        JsonLines([ID]),
        Stage(name="stg", source="feed", ghost=False),
    )
    for line_count in (2, 4, 4):
        landing.load_new(
            make_df("line int, body string", numbered_lines[:line_count]), "line"
        )
    assert_rows_equal(landing.staged.read(), [(0, 1), (2, 1)])
    assert_rows_equal(landing.quarantine.read(), [(1, "{}", "key"), (3, "{", "syntax")])


def test_json_parser_handles_duplicate_keys_long_numbers_and_deep_nesting():
    line_format = JsonLines([ID, Field("email"), Field("city", path="address.city")])
    expected = {
        '{"id":1,"address":{"city":"A","x":1,"x":2}}': (1, None, "A"),
        '{"email":{"b":{"a":1,"a":2},"c":3},"id":2}': (2, None, None),
        f'{{"id":3,"other":{"9" * 1200},"email":{"9" * 1200}e999}}': (3, None, None),
        '{"id":0,"id":4,"address":{"city":"A","city":"7:"},"email":":"}': (
            4,
            ":",
            "7:",
        ),
        f'{{"other":{"[" * 2000}{"]" * 2000},"id":5}}': (5, None, None),
    }
    assert_rows_equal(
        line_format.parse(lines(expected)),
        [(body, *values, None) for body, values in expected.items()],
    )


def test_json_parser_matches_stdlib_on_fuzzed_lines():
    rng = random.Random(2)
    original = '{"id": -120, "text":"a\\"\\\\ 1\\u00e9", "x":[1.5e+3,0,true,null,{"":""}],"address":{"city":"7"}}'

    def mutate_line():
        chars = list(original)
        for i in rng.sample(range(len(chars)), rng.randrange(1, 4)):
            chars[i] = rng.choice(["", chars[i]]) + rng.choice(
                ["", *'"\\{}[]:,.-+e01 ']
            )
        return "".join(chars)

    def parse_with_stdlib(body):
        try:
            record = json.loads(body)
        except ValueError:
            return "syntax"
        record_id, text = (record.get(name) for name in ("id", "text"))
        return record_id if type(record_id) is int else None, (
            text if isinstance(text, str) else None
        )

    parsed_df = JsonLines([Field("id", LongType()), Field("text")]).parse(
        lines({mutate_line() for _ in range(8000)})
    )
    for row in parsed_df.collect():
        assert (row.reject_reason or (row.id, row.text)) == parse_with_stdlib(
            row.body
        ), row.body
