"""Decoding of broker messages: what is kept, what is quarantined."""

import json

from pyspark.sql import functions as F

from clickstar.operators.decode import decode_events, parse_records, quarantine_bad_messages
from clickstar.operators.facts import option_items
from clickstar.operators.quality import field_type_violations
from clickstar.schema import RECORD_SCHEMA


def records(spark, texts):
    rows = [
        ("shop_events", 0, i, None, None if t is None else t.encode("utf-8"), None, 0) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_kept_messages_and_field_text(spark):
    texts = [
        '{"id":"a","option":[{"option_id": "1", "option_label": "x"}]}',
        '{"id":"b","option":{"a": 1}}',
        '{"id":7}',
        '{"id":"d","time_stamp":"5"}',
        '{"id":"e","time_stamp":5.5}',
        '{"id":"k","local_time":" 2025-03-02 ","option":[{"option_id":"1","option_label":"màu đá "}]}',
        '{"store_id":40,"email":true,"extra":{"id":"nested"}}',
    ]
    got = {r["offset"]: r for r in decode_events(records(spark, texts)).collect()}
    assert got[0]["option"] == '[{"option_id":"1","option_label":"x"}]'
    assert got[1]["option"] == '{"a":1}'
    assert got[2]["id"] == "7"
    assert got[3]["id"] == "d" and got[3]["time_stamp"] is None
    assert got[4]["id"] == "e" and got[4]["time_stamp"] is None
    assert got[5]["local_time"] == " 2025-03-02 "
    assert got[5]["option"] == '[{"option_id":"1","option_label":"màu đá "}]'
    assert got[6]["store_id"] == "40" and got[6]["email"] == "true" and got[6]["id"] is None


def test_rejected_messages_go_to_quarantine(spark):
    # Made-up broken messages: truncated, not JSON, JSON null, an array,
    # an empty object, wrongly cased keys, empty bytes and a NULL value.
    texts = ['{"id":"f"', "nope", "null", '[{"id":"g"}]', "{}", '{"ID":"h","zz":1}', "", None, '{"id":"ok"}']
    df = records(spark, texts)
    kept = decode_events(df).collect()
    rejected = quarantine_bad_messages(df).orderBy("offset").collect()
    assert [r["id"] for r in kept] == ["ok"]
    assert [r["offset"] for r in rejected] == list(range(8))
    assert rejected[0]["raw_text"] == '{"id":"f"'
    assert rejected[6]["raw_text"] == "" and rejected[7]["raw_text"] is None
    assert len(kept) + len(rejected) == len(texts)


def test_decoding_parses_each_message_once(spark):
    df = records(spark, ['{"id":"a"}'])
    plan = decode_events(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_characters_beyond_the_basic_plane_are_kept_in_nested_values(spark):
    texts = [
        '{"id":"a","option":[{"option_id":"1","option_label":"ring \U0001F48D"}]}',
        '{"id":"b","option":{"x":"\U0001F600\U0001F600 and \\\\uD83D\\\\uDE00"}}',
        '{"id":"d","option":["\\\\\U0001F600"]}',
        '{"id":"c","user_agent":"plain \U0001F600","email":["\U0001F600"]}',
    ]
    got = {r["id"]: r for r in decode_events(records(spark, texts)).collect()}
    assert got["a"]["option"] == '[{"option_id":"1","option_label":"ring \U0001F48D"}]'
    assert got["b"]["option"] == '{"x":"\U0001F600\U0001F600 and \\\\uD83D\\\\uDE00"}'
    assert got["d"]["option"] == '["\\\\\U0001F600"]'
    assert got["c"]["user_agent"] == "plain \U0001F600"
    assert got["c"]["email"] == '["\U0001F600"]'


def test_the_text_of_a_json_string_never_changes(spark):
    # Made-up strings that spell an escape themselves.
    spelled = '[{"option_id":"\\uD83D\\uDE00"}]'
    texts = [json.dumps({"id": "a", "option": spelled, "email": ["\U0001F600"]}), json.dumps({"id": "b", "ip": "\\uD83D\\uDE00"})]
    got = {r["id"]: r for r in decode_events(records(spark, texts)).collect()}
    assert got["a"]["option"] == spelled and got["a"]["email"] == '["\U0001F600"]'
    assert got["b"]["ip"] == "\\uD83D\\uDE00"


def test_values_of_the_wrong_type_are_counted_as_written(spark):
    texts = ['{"id":"a","time_stamp":5.0}', '{"id":"b","time_stamp":"5"}', '{"id":"c","time_stamp":12345678901234567890}',
             '{"id":1,"id":2,"time_stamp":7}', '{"id":{"x":1,"x":2},"ip":null}', '{"id":"d","email":["x"],"time_stamp":5e3}']
    got = {r["field"]: r["violations"] for r in field_type_violations(parse_records(records(spark, texts))).collect()}
    assert {f: n for f, n in got.items() if n} == {"id": 2, "email": 1, "time_stamp": 3}
    assert len(got) == 14


def test_only_one_strict_json_object_is_a_message(spark):
    # Deliberately malformed messages, made up for the test.
    texts = ['{"id":"a"} junk', '{"id":"a"}{"id":"b"}', "{'id':'sq'}", '{"id":"a"},{"id":"b"}', '[{"id":"a"}]',
             '{"id":"a"}]', '{"id":"a"}] junk', '{"id":"a"}],[{"id":"b"}', '{"id":NaN}', '{"id":"a","time_stamp":NaN}', '{"id":"ok","time_stamp":"7"}']
    log = records(spark, texts)
    assert [r.offset for r in decode_events(log).collect()] == [10]
    assert {r.raw_text for r in quarantine_bad_messages(log).collect()} == set(texts[:10])


def test_option_lists_keep_objects_at_their_positions(spark):
    # Deliberately mixed and damaged lists, made up for the test.
    options = ['[1,{"option_id":"a"}]', '[{"option_id":"a"}] junk', '{"option_id":"b","option_label":"\U0001F600 "}', "[]", "", None, "null",
               '[{"option_id":"a"}]] junk', '{"option_id":"a"}]', '["{\\"option_id\\":\\"q\\"}"]', '"[{\\"option_id\\":\\"q\\"}]"']
    facts = spark.createDataFrame([(str(i), None, o) for i, o in enumerate(options)], "id string, date_key date, option string")
    got = sorted((r.id, r.pos, r.option_id, r.option_label) for r in option_items(facts).collect())
    assert got == [("0", 1, "a", None), ("2", 0, "b", "\U0001F600 ")]
