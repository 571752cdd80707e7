"""Typed loading of landed listing pages, against a plain reading of the same rules."""

import datetime as dt
import json
import re

import pandas as pd
import pytest
from pyspark.sql.types import ArrayType, BooleanType, LongType, TimestampNTZType

from trialframe.functions.names import camel
from trialframe.operators.entity_json import ENTITIES
from trialframe.plans.listings import listed_visits, listing_values, value_rows
from trialframe.sources.listings import load_listings

PAGES = "page_id bigint, listing_id bigint, entity string, study_key string, page bigint, body string"


class Rejected(Exception):
    pass


def read_date(value):
    if value in (None, ""):
        return "1969-04-20 16:20:00.000000"
    try:
        moment = dt.datetime.fromisoformat(value)
    except (ValueError, TypeError):
        raise Rejected from None
    moment = moment if moment.tzinfo is None else moment.astimezone(dt.UTC)
    return moment.strftime("%Y-%m-%d %H:%M:%S.%f")


def read_value(value, dtype):
    if isinstance(dtype, TimestampNTZType):
        return read_date(value)
    if isinstance(dtype, LongType):
        if isinstance(value, str):
            return str(int(value)) if re.fullmatch(r"\s*[+-]?\d+\s*", value) else "0"
        return str(int(value or 0))
    if isinstance(dtype, BooleanType):
        true = value.strip().lower() in ("true", "1", "yes", "y", "t") if isinstance(value, str) else bool(value)
        return str(true).lower()
    return "" if value is None else str(value)


def member(item, name):
    return item.get(camel(name), item.get(name))


def read_fields(item, schema, optional=(), prefix=""):
    for f in schema:
        value = member(item, f.name)
        if isinstance(f.dataType, ArrayType):
            for i, inner in enumerate([] if value is None else value if isinstance(value, list) else [value]):
                if not isinstance(inner, dict):
                    raise Rejected
                yield from read_fields(inner, f.dataType.elementType, prefix=f"{f.name}[{i}].")
        elif f.name in optional and (value is None or isinstance(f.dataType, TimestampNTZType) and value == ""):
            yield prefix + f.name, None
        else:
            yield prefix + f.name, read_value(value, f.dataType)


def expected(pages):
    for page in pages.itertuples():
        body = json.loads(page.body)
        if page.page >= ((body.get("pagination") or {}).get("totalPages") or 1):
            continue
        for position, item in enumerate(body.get("data") or []):
            if page.entity == "users":
                item["studyKey"] = page.study_key
            entity = ENTITIES[page.entity]
            try:
                yield from [(page.page_id, position, page.entity, *leaf) for leaf in read_fields(item, entity.schema, entity.optional)]
            except Rejected:
                pass


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_every_value_of_every_item(spark, folder, request, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    found = sorted(map(tuple, listing_values(spark, data_dir, scratch_dir).collect()))
    assert found == sorted(expected(pd.read_parquet(f"{data_dir}/listing_pages.parquet")))
    landed = spark.read.parquet(f"{data_dir}/visits.parquet").schema
    loaded = spark.read.parquet(f"{scratch_dir}/visits").schema
    assert {f.name: f.dataType for f in landed} == {f.name: f.dataType for f in loaded if f.name not in ("page_id", "page", "position")}


def page(page_id, entity, data, number=0, total=1, study="S"):
    body = data if isinstance(data, str) else json.dumps({"pagination": {"totalPages": total}, "data": data})
    return page_id, 1, entity, study, number, body


GOOD, BAD = "2025-01-31T10:00:00+02:00", "2025-02-30T10:00:00Z"

#: By entity, items of which the first is fine and the others are not, with the reason.
BAD_ITEMS = {
    "sites": [{"siteId": 1}, ({"siteId": 2, "dateCreated": BAD}, "bad_timestamp")],
    "forms": [{"formId": 1}, ({"date_modified": "yesterday"}, "bad_timestamp")],
    "variables": [{"variableId": 1}, (5, "not_an_object")],
    "intervals": [{"forms": {"formId": "7"}}, ({"forms": [{"formId": 7}, "VS"]}, "bad_list_item")],
    "users": [{"roles": [{"dateCreated": GOOD}]}, ({"roles": [{"level": 1}, {"dateCreated": BAD}]}, "bad_list_item")],
    "subjects": [{"keywords": None}, ({"keywords": [None]}, "bad_list_item")],
    "visits": [{"dueDate": ""}, ({"dueDate": BAD}, "bad_timestamp")],
    "record_revisions": [{"recordId": "n/a"}, ("text", "not_an_object")],
    "queries": [{"queryComments": []}, ({"queryComments": {"date": BAD}}, "bad_list_item")],
}


def test_bad_items_are_set_aside_with_a_reason(spark, scratch_dir):
    rows = [page(i, entity, [good, *(item for item, _ in bad)]) for i, (entity, (good, *bad)) in enumerate(BAD_ITEMS.items())]
    tables = load_listings(spark.createDataFrame(rows, PAGES), scratch_dir)
    assert {entity: tables[entity].count() for entity in BAD_ITEMS} == dict.fromkeys(BAD_ITEMS, 1)
    rejects = {(r.entity, r.position): r.reason for r in tables["rejects"].collect()}
    assert rejects == {(entity, i + 1): reason for entity, (_, *bad) in BAD_ITEMS.items() for i, (_, reason) in enumerate(bad)}
    assert tables["intervals"].first().forms[0].form_id == 7
    assert tables["users"].first().study_key == "S"
    assert tables["users"].first().roles[0].date_created == dt.datetime(2025, 1, 31, 8)


def test_pages_outside_their_listing(spark, scratch_dir):
    rows = [page(1, "sites", [{"siteId": 1}], 0, 2), page(2, "sites", [{"siteId": 2}], 1, 2), page(3, "sites", [{"siteId": 3}], 2, 2),
            page(4, "sites", '{"data": [{"siteId": 4}]}'), page(5, "sites", '{"data": [{"siteId": 5}]}', 1), page(6, "sites", "{"),
            page(7, "sites", '{"data": "none"}'), page(8, "sites", None), page(9, "planets", [{"id": 1}]), page(10, "sites", '{"data": {"siteId": 10}}')]
    tables = load_listings(spark.createDataFrame(rows, PAGES), scratch_dir)
    assert sorted(r.site_id for r in tables["sites"].collect()) == [1, 2, 4, 10]
    assert {r.page_id: r.reason for r in tables["rejects"].collect()} == {
        3: "beyond_last_page", 5: "beyond_last_page", 6: "malformed_page", 7: "data_not_a_list", 9: "unknown_entity"}


def test_a_second_load_replaces_the_first(spark, scratch_dir):
    first, second = ([page(1, entity, [{}])] for entity in ("sites", "visits"))
    load_listings(spark.createDataFrame(first, PAGES), scratch_dir)
    tables = load_listings(spark.createDataFrame(second, PAGES), scratch_dir)
    assert (tables["sites"].count(), tables["visits"].count()) == (0, 1)
    assert value_rows(tables["visits"], "visits").where("value is null").count() == 4


def test_listed_visits_keep_their_place(spark, sf_dir):
    visits = listed_visits(spark, sf_dir)
    assert visits.columns[:3] == ["page_id", "page", "position"]
    assert visits.count() == visits.dropDuplicates(["page_id", "position"]).count() > 100
