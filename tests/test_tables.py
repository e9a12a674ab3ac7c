import json

import pytest
from pyspark.sql import functions as F

from rowkeeper.plans import tables
from rowkeeper.sources.sinks import finished, write_if_absent
from tests.conftest import data
from tests.oracle import assert_same

CASES = [
    (tables.table_row_counts, tables.TABLE_ROW_COUNTS_SQL),
    (tables.load_order_tables, tables.LOAD_ORDER_TABLES_SQL),
    (tables.conform_product_types, tables.CONFORM_PRODUCT_TYPES_SQL),
    (tables.clustered_order_layout, tables.CLUSTERED_ORDER_LAYOUT_SQL),
    (tables.active_session_subset, tables.ACTIVE_SESSION_SUBSET_SQL),
    (tables.session_active_flag, tables.SESSION_ACTIVE_FLAG_SQL),
    (tables.json_profile, tables.JSON_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data(scale)
    assert_same(job(spark, root), root, sql)


def test_load_twice_is_load_once(spark, small, tmp_path):
    out = str(tmp_path / "load")
    first = {r.table: r for r in tables.load_order_tables(spark, small, out=out).collect()}
    snapshot = {t: finished(spark, f"{out}/{t}") for t in first}
    second = {r.table: r for r in tables.load_order_tables(spark, small, out=out).collect()}
    assert all(r.rows_written == 0 for r in second.values())
    assert all(first[t].rows_written == first[t].rows_read for t in first)
    assert snapshot == {t: finished(spark, f"{out}/{t}") for t in first}


def test_write_if_absent_keeps_existing_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(f"{path}/attempt-cut-short")  # a write that was never finished
    assert finished(spark, path) is None
    assert write_if_absent(spark.range(3), path)
    assert not write_if_absent(spark.range(10), path)
    assert spark.read.parquet(finished(spark, path)).count() == 3


def strict_json(text):
    try:
        return True, json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_profile_against_strict_parser(spark, scale):
    root = data(scale)
    got = {r.id: (r.valid, r.lang, r.logins) for r in tables.json_profile(spark, root).collect()}
    for r in spark.read.parquet(f"{root}/app_users.parquet").select("id", "profile").collect():
        if r.profile is None:
            assert got[r.id] == (None, None, None)
            continue
        ok, obj = strict_json(r.profile)
        lang = logins = None
        if ok and isinstance(obj, dict):
            lang = obj.get("lang") if isinstance(obj.get("lang"), str) else None
            v = obj.get("logins")
            logins = v if isinstance(v, int) and not isinstance(v, bool) else None
        assert got[r.id] == (ok, lang, logins), r.profile[:200]


def test_json_edge_cases(spark):
    # Made-up profile texts covering trailing text, quoting and number forms.
    texts = ['{"lang":"en","logins":5}', '{"a":1} x', "{'lang':'en'}", '{"lang":5,"logins":1.5}',
             ' [1] ', '{"logins":12345678901234567890}', '{"a"', '{"a":1}]', '{"a":1}] x', '[1]]', '{"a":1,"a":2}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, profile string")
    from rowkeeper.functions.json import is_valid_json, member_of_type
    got = [tuple(r) for r in df.select(is_valid_json("profile"),
                                       member_of_type("profile", "lang", "STRING", "string"),
                                       member_of_type("profile", "logins", "BIGINT", "bigint")).collect()]
    assert got == [(True, "en", 5), (False, None, None), (False, None, None), (True, None, None),
                   (True, None, None), (True, None, None), (False, None, None),
                   (False, None, None), (False, None, None), (False, None, None), (True, None, None)]


def test_clustered_files_cover_narrow_ranges(spark, small, tmp_path):
    out = str(tmp_path / "layout")
    df = tables.clustered_order_layout(spark, small, out=out, files=4)
    ranges = (df.groupBy(F.input_file_name().alias("f"))
              .agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi"))
              .orderBy("lo").collect())
    assert len(ranges) > 1
    assert all(a.hi <= b.lo for a, b in zip(ranges, ranges[1:]))
