"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

from pyspark.sql import functions as F

from tallyward.functions.variants import as_whole_number, parse_json
from tests.support import assert_rows_equal, create_df


def test_parse_json_requires_exactly_one_value(spark):
    valid = ['{"n":5}', ' {"n": 5}\n', '{"n":5,"tail":"}]"}']
    invalid = [
        '{"n":5},"x":1',
        '{"n":5}}] junk',
        '{"n":5}] junk',
        '{"n":5},"x"',
        '{"n":5} x',
    ]
    invalid += ['{"n":5', '{"n":5},{"n":5}', '{"n":5},"x"]', "", None]
    df = create_df(spark, "text string", zip(valid + invalid))
    assert_rows_equal(
        df.select("text", parse_json("text", "$.n", "int")),
        [(text, 5) for text in valid] + [(text, None) for text in invalid],
    )


def test_as_whole_number_depends_on_value_not_notation(spark):
    cases = {
        "120": 120,
        "120.0": 120,
        "1.2E7": 12_000_000,
        "1e3": 1000,
        "-0.0": 0,
        "25e-1": None,
    }
    cases |= {
        "7.5": None,
        "1e30": None,
        '"12"': None,
        "true": None,
        str(2**63 - 1): 2**63 - 1,
    }
    cases |= {"120.00000000000000001": None, str(2**63): None}
    df = create_df(spark, "text string", zip(cases))
    assert_rows_equal(
        df.select("text", as_whole_number(parse_json(F.col("text")))), cases.items()
    )
