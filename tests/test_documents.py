"""Tests for JSON columns. Malformed documents are intentional, and none is a real API response."""

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DecimalType, StringType, StructType

from tests.builders import (
    A,
    assert_rows_equal,
    parse_timestamp,
    create_df,
    make_survey_body,
)
from wellspark.operators import documents
from wellspark.plans.configs import build_config_documents
from wellspark.plans.surveys import with_outcomes
from wellspark.queries.documents import json_documents_to_rows, json_quarantine
from wellspark.sources.survey_service import MD_FIELD, TVD_FIELD


def create_bodies_df(spark, bodies):
    return create_df(spark, "id int, body string", enumerate(bodies))


def test_schema_is_applied_to_each_array_element_independently(spark):
    bodies = [
        '{"rows":[{"n":1.5,"s":"a\\/b"},null,7,{"n":"2","s":3},{"n":true},{"N":1,"n":1,"n":1e2}],'
        '"meta":{"id":123456789012345678901234567890,"by":"r\\u00e9"}}',
        "{'rows':[{'s':'c\\'d'}],'meta':{'id':1.5,'by':{}}}",
        "{rows:[{n:4}]}",
        '[{"n":5}]',
        '{"rows":[{"n":6}]',
        '{"rows":[{"n":7}]}}',
        '{"rows":{"n":8}}',
        None,
    ]
    kwargs = {
        "schema": StructType.fromDDL("n double, s string"),
        "path": "$.rows",
        "root_values": {
            "long": ("$.meta.id", DecimalType(38, 0)),
            "by": ("$.meta.by", StringType()),
        },
    }
    root_values = (Decimal("123456789012345678901234567890"), "ré")
    expected = [
        (0, 1, 1.5, "a/b", *root_values),
        *((0, position, None, None, *root_values) for position in (2, 3, 4, 5)),
        (0, 6, 100.0, None, *root_values),
        (1, 1, None, "c'd", None, None),
        (3, 1, 5.0, None, None, None),
    ]
    bodies_df = create_bodies_df(spark, bodies)
    assert_rows_equal(
        documents.documents_to_rows(bodies_df, "body", **kwargs), expected
    )
    lenient_df = documents.documents_to_rows(
        bodies_df, "body", **kwargs, unquoted_keys=True
    )
    assert_rows_equal(lenient_df, [*expected, (2, 1, 4.0, None, None, None)])


def test_json_reject_reasons(spark):
    bodies_by_reason = {
        None: [
            "{}",
            " \n[[[1,2,3],4],5] ",
            "{'a\\'b':'c'}",
            '{"a:b":"c:d","a:b":1}',
            '{"":null}',
        ],
        "missing": [None, "", " \t\r\n"],
        "root": ["Howdy!", '"text"', "12", "null", " {}", "\f{}"],
        "malformed": [
            *(
                '{"abc"}',
                '{"abc":True}',
                '{"abc":undefined}',
                "{a:1}",
                '{"a":NaN}',
                "[1,]",
                "[01]",
            ),
            *('{"a":[1', "{} x", "{}]", "{},{}", "[1],2]", "[/*c*/1]"),
        ],
    }
    expected = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    validated_df = documents.with_json_reject_reason(
        create_bodies_df(spark, [body for body, _ in expected]), "body"
    )
    assert_rows_equal(validated_df, expected, "body", "reason")


def test_parses_stations_alongside_large_or_deeply_nested_values(spark):
    depth = documents.MAX_NESTING_DEPTH - 1
    extra_values = ['"' + "x" * 21_000_000 + '"', "9" * 1200, "[" * depth + "]" * depth]
    extra_values.append('{"a":' * depth + "1" + "}" * depth)
    bodies = [
        make_survey_body((5, 4))[:-1] + f',"extra":{value}}}' for value in extra_values
    ]
    rows = [(i, f"{i}00", 200, None, body) for i, body in enumerate(bodies)]
    responses_df = create_df(spark, "survey_responses", rows).repartition(2)
    assert_rows_equal(
        documents.with_json_reject_reason(responses_df, "body"), [(None,)] * 4, "reason"
    )
    schema = StructType.fromDDL(f"{MD_FIELD} double")
    rows = documents.documents_to_rows(responses_df, "body", schema, "$.elements")
    assert_rows_equal(rows, [(5,)] * 4, MD_FIELD)
    wells_df = responses_df.selectExpr("api14", "left(api14, 1) AS api_fm")
    assert_rows_equal(
        with_outcomes(wells_df, responses_df), [("loaded",)] * 4, "outcome"
    )


def test_excessive_nesting_is_quarantined_without_failing_the_job(spark):
    validated_df = documents.with_json_reject_reason(
        create_bodies_df(spark, ["[" * 1_000_000]).repartition(1), "body"
    )
    assert_rows_equal(validated_df, [("malformed",)], "reason")


def test_path_profile(spark):
    nested_body = "[" * 40 + "]" * 40
    bodies = [
        '{"a":[1,2.5,{"B":null}],"\\u00e9":"x","k":1,"k":true}',
        '{"a":[3]}',
        nested_body,
    ]
    skipped_bodies = ["7", "{'a':1}", '{"a":NaN}', '{"a":1} x', "", None]
    expected = [
        ("$", "object", 2, 2),
        ("$.a", "array", 2, 2),
        ("$.a[]", "number", 3, 2),
        ("$.a[]", "object", 1, 1),
        ("$.a[].B", "null", 1, 1),
        ("$.é", "string", 1, 1),
        ("$.k", "boolean", 1, 1),
        *(("$" + "[]" * depth, "array", 1, 1) for depth in range(40)),
    ]
    assert_rows_equal(
        documents.profile_paths(
            create_bodies_df(spark, bodies + skipped_bodies), "body"
        ),
        expected,
    )


def test_export_is_sorted_ascii_and_round_trips(spark):
    config_name = 'a"\\/\n\x01\x7f\x80翿\U0001f600'
    config_row = (
        A,
        Decimal(1),
        parse_timestamp("2003-01-15 12:05:06"),
        config_name,
        Decimal(10**17),
    )
    rows = [config_row, (A, None, None, None, None), config_row, (None, Decimal(1))]
    configs_df = create_df(spark, "wellbore_configs", rows)
    [(_, exported_json)] = build_config_documents(
        configs_df, "America/Anchorage"
    ).collect()
    config_json = (
        '{"id":1,"date":"2003-01-15T21:05:06.000Z",'
        '"name":"a\\"\\\\/\\n\\u0001\x7f\\u0080\\u7FFF\\uD83D\\uDE00",'
        '"flow_path":100000000000000000}'
    )
    null_config_json = '{"id":null,"date":null,"name":null,"flow_path":null}'
    assert (
        exported_json
        == f'{{"well_key":"{A}","configs":[{null_config_json},{config_json},{config_json}]}}'
    )
    assert json.loads(exported_json)["configs"][1]["name"] == config_name


def parse_lenient_json(body, unquoted_keys):
    """Normalize quoting and parse as JSON. Return None unless the body is a valid object or array."""

    def normalize_quotes(token):
        double_quoted, single_quoted, key = token.groups()
        if single_quoted is not None:
            replacements = {"\\'": "'", '"': '\\"'}
            return '"%s"' % re.sub(
                r'\\.|"',
                lambda match: replacements.get(match[0], match[0]),
                single_quoted,
            )
        return double_quoted or (f'"{key}"' if unquoted_keys else key)

    token_pattern = r"""("(?:[^"\\]|\\.)*")|'((?:[^'\\]|\\.)*)'|(\w+)(?=\s*:)"""
    try:
        root = json.loads(re.sub(token_pattern, normalize_quotes, body or ""))
    except ValueError:
        return None
    return root if isinstance(root, dict | list) else None


def get_typed_field(obj, name, *allowed_types):
    field_value = obj.get(name) if isinstance(obj, dict) else None
    return field_value if type(field_value) in allowed_types else None


@pytest.fixture(scope="module")
def answers(data_dir):
    return pq.read_table(f"{data_dir}/sf0.1/survey_responses.parquet").to_pylist()


def test_flattened_responses_match_brute_force(spark, data_dir, answers):
    expected = []
    for response in answers:
        root = parse_lenient_json(response["body"], unquoted_keys=True)
        elements = (
            root if isinstance(root, list) else get_typed_field(root, "elements", list)
        )
        meta = get_typed_field(root, "meta", dict)
        trace = get_typed_field(meta, "trace", int)
        tool = get_typed_field(meta, "tool", str)
        for position, element in enumerate(elements or [], 1):
            depths = (
                get_typed_field(element, name, int, float)
                for name in (MD_FIELD, TVD_FIELD)
            )
            expected.append(
                (response["response_id"], position, *depths, trace and str(trace), tool)
            )
    assert_rows_equal(json_documents_to_rows(spark, f"{data_dir}/sf0.1"), expected)


def test_quarantined_responses_match_brute_force(spark, data_dir, answers):
    invalid_responses = [
        response
        for response in answers
        if parse_lenient_json(response["body"], unquoted_keys=False) is None
    ]
    expected = [
        (response["response_id"], response["body"]) for response in invalid_responses
    ]
    assert_rows_equal(
        json_quarantine(spark, f"{data_dir}/sf0.1"), expected, "response_id", "body"
    )
