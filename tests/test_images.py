"""Which records are JSON objects, and which of their row images have fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakecensus import schemas
from lakecensus.functions.images import has_fields, image_has_fields, image_or_empty, is_json_object

# Made-up records, and whether their image "after" is an object with a field.
RECORDS = {
    '{"after":{"a":1}}': True,
    '{"after": { "a" : null }}': True,
    '{"after":{ }}': False,
    '{"after":{}}': False,
    '{"after":null}': False,
    '{"after":["a"]}': False,
    '{"after":"{a}"}': False,
    r'{"after":"{\"a\":1}"}': True,
    r'{"after":"{\"a"}': False,
    r'{"after":"{\u0022a\u0022:1}"}': True,
    """{"after":"{'a':1}"}""": True,
    """{'after':'{"a'}""": False,
    '{"op":"c"}': False,
}


def test_images_with_fields(spark):
    records = spark.createDataFrame([(r,) for r in RECORDS], "value string").coalesce(1)
    image = image_or_empty(F.from_json("value", schemas.ENVELOPE)["after"])
    rows = records.select("value", image_has_fields(image, F.col("value")), has_fields(image)).collect()
    assert {r[0]: r[1] for r in rows} == {r[0]: r[2] for r in rows} == RECORDS


def test_json_objects(spark):
    texts = {"{}": True, ' \t\r\n{"a":[1]} ': True, '{"a":1': False, '{"a":1},{}': False, "[{}]": False, "1": False, '"{}"': False, "": False,
             "{} x": False, "\ufeff{}": False, "\xa0{}": False, "{a}": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == texts


def test_an_object_is_parsed_once(spark):
    plan = spark.createDataFrame([], "t string").select(is_json_object(F.col("t")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("json_") == 1
