"""Attribute text rendering and attribute maps."""

from __future__ import annotations

from pyspark.sql import functions as F

from telestore.functions.attributes import attribute_map, attribute_text, double_text
from telestore.schemas import ATTRS


def test_double_text_matches_json_number_form(spark):
    # plain from 1e-6 up to 1e21, exponent form outside, shortest digits
    expected = {
        0.5: "0.5", 3.0: "3", -12.25: "-12.25", 1e21: "1e+21", 1e-7: "1e-7", 1e-6: "0.000001",
        1.5e-7: "1.5e-7", 123456789.0: "123456789", 1e20: "100000000000000000000",
        12345678.901234567: "12345678.901234567", 0.001: "0.001", 1e300: "1e+300",
        -2.5e-9: "-2.5e-9", 51.5: "51.5", 100.0: "100", 7e22: "7e+22", 0.0001234: "0.0001234",
    }
    df = spark.createDataFrame([(v,) for v in expected], "d double")
    got = {r.d: r.t for r in df.select("d", double_text(F.col("d")).alias("t")).collect()}
    assert got == expected


def test_double_text_special_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "d double")
    assert [r.t for r in df.select(double_text(F.col("d")).alias("t")).collect()] == ["NaN", "Infinity", "-Infinity", None]


def test_attribute_text_of_every_member(spark):
    # made-up attribute values, one per member
    rows = [(
        [
            {"key": "s", "value": {"stringValue": " Pro "}},
            {"key": "b", "value": {"boolValue": False}},
            {"key": "i", "value": {"intValue": -42}},
            {"key": "d", "value": {"doubleValue": 2.0}},
            {"key": "y", "value": {"bytesValue": bytearray(b"\x00\xff")}},
            {"key": "a", "value": {"arrayValue": '{"values":[{"stringValue":"x"},{"intValue":"51"},{"doubleValue":51.5}]}'}},
            {"key": "k", "value": {"kvlistValue": '{"values":[{"key":"z","value":{"boolValue":true}},{"key":"a","value":{"stringValue":"q"}}]}'}},
            {"key": "n", "value": {}},
        ],
    )]
    df = spark.createDataFrame(rows, f"attrs {ATTRS}")
    out = df.select(F.explode("attrs").alias("a")).select("a.key", attribute_text(F.col("a.value")).alias("t"))
    got = {r.key: r.t for r in out.collect()}
    assert got == {
        "s": " Pro ", "b": "false", "i": "-42", "d": "2", "y": "AP8=",
        "a": '["x",51,51.5]', "k": '{"a":"q","z":true}', "n": "",
    }


def test_doubles_inside_lists_read_like_those_outside(spark):
    texts = {"12345678.5": "12345678.5", "0.0005": "0.0005", "1e-5": "0.00001", "1.5E-7": "1.5e-7", "3.0": "3", "1e21": "1e+21", "0.0": "0", '"NaN"': '"NaN"'}
    values = ",".join(f'{{"doubleValue":{t}}}' for t in texts)
    df = spark.createDataFrame([([{"key": "a", "value": {"arrayValue": f'{{"values":[{values}]}}'}}],)], f"attrs {ATTRS}")
    assert df.select(attribute_text(F.col("attrs")[0].value)).first()[0] == "[" + ",".join(texts.values()) + "]"


def test_attribute_map_last_key_wins_and_empty_filter(spark):
    rows = [([
        {"key": "host", "value": {"stringValue": "a"}},
        {"key": "Host", "value": {"stringValue": "B"}},
        {"key": "host", "value": {"stringValue": ""}},
        {"key": None, "value": {"stringValue": "x"}},
    ],)]
    df = spark.createDataFrame(rows, f"attrs {ATTRS}")
    r = df.select(attribute_map(F.col("attrs")).alias("m"), attribute_map(F.col("attrs"), drop_empty=True).alias("e")).first()
    assert r.m == {"Host": "B", "host": ""}
    assert r.e == {"Host": "B"}


def test_attribute_map_of_null_list_is_empty(spark):
    df = spark.createDataFrame([(None,)], f"attrs {ATTRS}")
    assert df.select(attribute_map(F.col("attrs")).alias("m")).first().m == {}


def test_nested_lists_render_plainly_and_keep_all_text(spark):
    value = "struct<stringValue:string,boolValue:boolean,intValue:bigint,doubleValue:double,bytesValue:binary,arrayValue:string,kvlistValue:string>"
    cases = [
        ('{"values":[{"arrayValue":{"values":[{"arrayValue":{"values":[{"intValue":"1"}]}}]}}]}', None, "[[[1]]]"),
        ('{"values":[{"kvlistValue":{"values":[{"key":"b","value":{"boolValue":true}},{"key":"a","value":{"arrayValue":{"values":[]}}}]}}]}', None, '[{"a":[],"b":true}]'),
        ('{"values":[{"stringValue":"x\\u0085y\\u2028z"}]}', None, '["x\u0085y\u2028z"]'),
        ('{"values":[{"doubleValue":1.0},{"doubleValue":2.5},{"doubleValue":"NaN"}]}', None, '[1,2.5,"NaN"]'),
        (None, '{"values":[{"key":"k","value":{"intValue":"7"}}]}', '{"k":7}'),
        ('{"values":[' + '{"arrayValue":{"values":[' * 11 + '{"stringValue":"deep"}' + "]}}" * 11 + "]}", None, "[" * 12 + '"deep"' + "]" * 12),
        ('{"values":[{"stringValue":"]}{\\"arrayValue\\":{}"},{"arrayValue":{}},{"arrayValue":{}}]}', None, '["]}{\\"arrayValue\\":{}",[],[]]'),
        (None, '{ "values" : [ {"value": {"kvlistValue": {"values": []}}, "key": "kvlistValue"} ] }', '{"kvlistValue":{}}'),
        ("{}", None, "[]"),
        (None, "{}", "{}"),
        ('{"values":[{"stringValue":"' + "long [text] " * 4000 + '"}]}', None, '["' + "long [text] " * 4000 + '"]'),
    ]
    rows = [((None, None, None, None, None, array, pairs), want) for array, pairs, want in cases]
    out = spark.createDataFrame(rows, f"v {value}, want string").select(attribute_text(F.col("v")).alias("got"), "want").collect()
    assert [r.got for r in out] == [r.want for r in out]
