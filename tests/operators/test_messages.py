"""Tests for message encoding and decoding. The malformed messages are synthetic."""

import json

from pyspark.sql.functions import col

from tallyhouse.operators.messages import (
    decode_ballots,
    decode_updates,
    encode_ballots,
    encode_updates,
)
from tallyhouse.schemas import BALLOT, MESSAGE, TALLY
from tests.support import (
    to_multiset,
    make_messages,
    get_physical_plan,
    collect_records,
    voter,
)


def decode_values(spark, values, *fields):
    decoded_df = decode_ballots(
        spark.createDataFrame(make_messages(*values), MESSAGE), *fields
    ).orderBy("msg_offset")
    return dict(zip(values, map(tuple, decoded_df.select(*fields).collect())))


def test_malformed_or_non_object_json_decodes_to_nulls(spark):
    valid = '{"id": "a", "age": 3}'
    values = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "not json",
        f"[{valid}]",
        "{'id': 'a'}",
        '{"id": "a", "age": NaN}',
    ]
    values += [
        valid + suffix for suffix in ("x", "}", "]", valid, f",{valid}", ",null")
    ]
    values += [valid[:length] for length in range(1, len(valid))]
    values += [
        '{"id": "a\\u00e", "age": 3}',
        '{"id": "a\t, "age": 3}',
        '{"id": "a\tb", "age": 3}',
        '{"age": 03}',
    ]
    assert decode_values(spark, values, "id", "age") == dict.fromkeys(
        values, (None, None)
    )


def test_rejects_json_with_injected_closing_brackets(spark):
    valid = '{"id": "a]", "candidate_id": "c1", "vote_count": 1, "list": [null]}'
    suffixes = [
        ",null]",
        ",null] junk",
        " ,\nnull ]}",
        ',""]',
        ',null],"x":[0',
        "},null]",
        ',"x":1',
    ]
    malformed = [valid + suffix for suffix in suffixes]
    assert decode_values(spark, [valid, *malformed], "id") == {
        valid: ("a]",),
        **dict.fromkeys(malformed, (None,)),
    }
    assert to_multiset(
        decode_updates(
            spark.createDataFrame(make_messages(valid, *malformed), MESSAGE)
        ),
        "msg_offset",
    ) == {(0,): 1}


def test_invalid_integer_nulls_only_its_own_field(spark):
    ages = [
        '"3"',
        '""',
        "3.0",
        "3e0",
        "true",
        "[3]",
        '{"id": "inner"}',
        str(2**31),
        str(-(2**31) - 1),
    ]
    values = [f'{{"id": "a", "age": {age}, "city": "b"}}' for age in ages]
    assert decode_values(spark, values, "id", "age", "city") == dict.fromkeys(
        values, ("a", None, "b")
    )


def test_string_fields_are_decoded_without_normalization(spark):
    expected = {
        '{"id": " A\\u00e9\\n", "pincode": 560001}': (" Aé\n", "560001"),
        '{"pincode": "007", "extra": {"id": "x"}, "id": ""}': ("", "007"),
        '{"ID": "a", "pincode": null}': (None, None),
        json.dumps({"note": "x" * 50_000, "id": "long"}): ("long", None),
    }
    assert decode_values(spark, list(expected), "id", "pincode") == expected


def test_filters_on_decoded_fields_do_not_reparse_json(spark):
    ballots_df = decode_ballots(spark.createDataFrame(make_messages("{}"), MESSAGE))
    assert (
        get_physical_plan(
            ballots_df.dropna(subset=["id", "age"]).filter(col("city") != "")
        ).count("from_json")
        == 1
    )


def test_ballot_encoding_round_trips(spark):
    rows = [
        voter(
            "v1",
            city='a"\\\t\x01😀',
            pincode="007",
            candidate_id="c1",
            voted_time=-(2**31),
        ),
        voter(None),
    ]
    ballots_df = spark.createDataFrame(rows, BALLOT)
    encoded_df = encode_ballots(ballots_df).select("msg_key", "msg_value")
    assert to_multiset(encoded_df, "msg_key") == to_multiset(ballots_df, "id")
    assert to_multiset(decode_ballots(encoded_df), *BALLOT.fieldNames()) == to_multiset(
        ballots_df
    )


def test_encode_updates_writes_compact_json_and_omits_nulls(spark):
    tally_df = spark.createDataFrame(
        [(None, "c1", 2**40, 'Ré"d', "a/b", "x\ty", "North")], TALLY
    )
    assert encode_updates(tally_df).first().msg_value == (
        '{"candidate_id":"c1","vote_count":1099511627776,"party_name":"Ré\\"d",'
        '"constituency_name":"a/b","candidate_name":"x\\ty","state":"North"}'
    )


def test_decode_updates_requires_candidate_id_and_integer_count(spark):
    valid = {"candidate_id": "c1", "vote_count": 0}
    messages = make_messages(
        {"vote_count": 1},
        {"candidate_id": "c1"},
        valid | {"vote_count": "1"},
        "junk",
        valid,
    )
    updates_df = decode_updates(spark.createDataFrame(messages, MESSAGE), "state")
    assert collect_records(updates_df) == [valid | {"state": None, "msg_offset": 4}]
