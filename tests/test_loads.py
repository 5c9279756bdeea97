"""Raw file readers and loaders on files written by the tests."""

import pytest

from spendcrawl.plans import spend
from spendcrawl.plans.search import agents_of_file
from spendcrawl.sources.catalog import append_raw, files_of
from spendcrawl.sources.files import read_headerless_csv, read_quoted_csv, read_lines
from spendcrawl.tables import RAW_ADDRESSES

# Made-up address records: multi-line, CR LF, doubled quotes, '' versus NULL.
ADDRESS_CSV = (
    'company_id,address,total_spend\n'
    '"CO1","1 MILL ROAD,\nKELBY,\nKB1 2AA","12.50"\n'
    '"CO2","2 X,\r\nYORK,\r\nY1","1e3"\n'
    ',"say ""hi"",\nBATH,",""\n'
    '"","",\n'
)
EXPECTED = [
    ("CO1", "1 MILL ROAD,\nKELBY,\nKB1 2AA", "12.50"),
    ("CO2", "2 X,\r\nYORK,\r\nY1", "1e3"),
    (None, 'say "hi",\nBATH,', ""),
    ("", "", None),
]


def _write(path, text):
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_quoted_csv_keeps_values_byte_for_byte(spark, tmp_path):
    path = _write(tmp_path / "a.csv", ADDRESS_CSV)
    rows = [tuple(r) for r in read_quoted_csv(spark, path, RAW_ADDRESSES).collect()]
    assert sorted(rows, key=repr) == sorted(EXPECTED, key=repr)


def test_malformed_record_fails_and_appends_nothing(spark, tmp_path):
    bad = _write(tmp_path / "bad.csv", 'company_id,address,total_spend\n"CO1","x","1","extra"\n')
    location = str(tmp_path / "raw")
    with pytest.raises(Exception):
        append_raw(read_quoted_csv(spark, bad, RAW_ADDRESSES), "raw_bad", location)
    assert not (tmp_path / "raw").exists() or not list((tmp_path / "raw").glob("*.parquet"))


def test_large_files_are_read_in_splits(spark, tmp_path):
    # Made-up records whose fields hold line feeds, commas and quotes, some longer than a split.
    fields = ['"a,\nb"', "", '""', '"say ""hi"",\n\n"', '"x\r\ny"', "plain", '"' + "long,\n" * 60 + '"']
    records = [(fields[n % 7], fields[n * 3 % 7], fields[n * n % 5]) for n in range(300)]
    path = _write(tmp_path / "a.csv", '"a\nb",c,d\n' + "".join(",".join(r) + "\n" for r in records))
    want = sorted((tuple(None if not f else f.removeprefix('"').removesuffix('"').replace('""', '"') for f in r) for r in records), key=repr)
    for size in ("1g", "1000b", "90b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = read_quoted_csv(spark, path, RAW_ADDRESSES)
            assert sorted(map(tuple, rows.collect()), key=repr) == want
            assert size == "1g" or rows.rdd.getNumPartitions() > 8
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


# Deliberately corrupted: quotes inside unquoted fields, open fields that close each other, too few fields.
@pytest.mark.parametrize("bad", ['"C1",x"y,"1"\nC2,"z"w","2"', '"C1","x"y,"1"', 'C1,x"y",1', '"C1","x"'])
def test_stray_quotes_fail_the_load(spark, tmp_path, bad):
    path = _write(tmp_path / "bad.csv", f"company_id,address,total_spend\n{bad}\n")
    with pytest.raises(Exception, match="Malformed CSV record"):
        spend.load_addresses(spark, path, str(tmp_path / "raw"), "stray_quotes.addresses")
    assert not spark.catalog.tableExists("stray_quotes.addresses")


def test_headerless_file_keeps_blank_lines(spark, tmp_path):
    path = _write(tmp_path / "c.txt", 'England\nYork*\n\n""\n"  Bath\t"\n"a,b"\n')
    rows = [r.city for r in read_headerless_csv(spark, path).collect()]
    assert rows == ["England", "York*", None, "", "  Bath\t", "a,b"]


def test_read_lines_numbers_lines(spark, tmp_path):
    path = _write(tmp_path / "agents.txt", "a\n\nb\n")
    assert [tuple(r) for r in read_lines(spark, path).collect()] == [(1, "a"), (2, ""), (3, "b")]


def test_second_load_appends_again(spark, tmp_path):
    path = _write(tmp_path / "a.csv", ADDRESS_CSV)
    location = str(tmp_path / "raw_addresses")
    spend.load_addresses(spark, path, location, name="raw_twice")
    assert spend.load_addresses(spark, path, location, name="raw_twice").count() == 8


def test_bad_amount_fails_the_run_before_the_mart(spark, tmp_path):
    addresses = _write(tmp_path / "a.csv", ADDRESS_CSV)
    cities = _write(tmp_path / "c.txt", "York*\n")
    with pytest.raises(Exception):
        spend.run_spend_warehouse(spark, addresses, cities, str(tmp_path / "run"), "bad_run")


def test_warehouse_run_end_to_end(spark, tmp_path):
    # An empty amount is not a number and would fail staging, so it becomes "7" here.
    addresses = _write(tmp_path / "a.csv", ADDRESS_CSV.replace('BATH,",""', 'BATH,","7"'))
    cities = _write(tmp_path / "c.txt", "England\nYork*\n\nBath\n")
    mart = spend.run_spend_warehouse(spark, addresses, cities, str(tmp_path / "run"), "good_run")
    assert [tuple(r) for r in mart.collect()][0][0] in {"BATH", "OTHER", "YORK"}
    report = {(r.field, r.test): r.failures for r in spark.table("spend_checks_report").collect()}
    assert report[("company_id", "not_null")] == 1
    assert report[("total_spend", "not_null")] == 1
    assert spark.table("stg.stg__cities").count() == 2


def test_load_keeps_a_table_stored_elsewhere(spark, tmp_path):
    spark.sql("CREATE SCHEMA IF NOT EXISTS kept")
    old = spark.createDataFrame([("CO9", "9 X,\nBATH,", "9")], RAW_ADDRESSES)
    old.write.mode("overwrite").saveAsTable("kept.addresses")
    path = _write(tmp_path / "a.csv", ADDRESS_CSV)
    rows = spend.load_addresses(spark, path, str(tmp_path / "raw"), "kept.addresses").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([*EXPECTED, ("CO9", "9 X,\nBATH,", "9")], key=repr)


@pytest.mark.parametrize("closed, opened", [('"12.50"', '"12.50'), ('"1e3"', '1e3"'), ('"",""', '"","6')])
def test_open_quote_fails_the_load(spark, tmp_path, closed, opened):
    first, found, last = ADDRESS_CSV.rpartition(closed)  # deliberately corrupted
    assert found
    path = _write(tmp_path / "open.csv", first + opened + last)
    with pytest.raises(ValueError, match="never closed"):
        spend.load_addresses(spark, path, str(tmp_path / "raw"), "open_quotes.addresses")
    assert not spark.catalog.tableExists("open_quotes.addresses")


def test_staging_views_follow_loads_in_other_sessions(spark, tmp_path):
    address = ("CO1", "1 A ST,\nYORK,\nY1", "2")
    tables = {"live.addresses": ([address], RAW_ADDRESSES), "live.cities": ([("Bath",)], "city string")}
    for name, (rows, schema) in tables.items():
        append_raw(spark.createDataFrame(rows, schema), name, str(tmp_path / name))
    spend.publish_staging(spark, *(files_of(spark, name) for name in tables), schema="live_staging")
    other = spark.newSession()
    assert [r.city for r in other.table("live_staging.stg__addresses").collect()] == ["OTHER"]
    append_raw(spark.createDataFrame([("York*",)], "city string"), "live.cities", "")
    append_raw(spark.createDataFrame([("CO2", "x,\nBATH,", None)], RAW_ADDRESSES), "live.addresses", "")
    for session in (spark, other):
        assert sorted(r.city for r in session.table("live_staging.stg__addresses").collect()) == ["BATH", "YORK"]
        assert session.table("live_staging.stg__cities").count() == 2


def test_agent_file_needs_usable_agents(spark, tmp_path):
    agent = "Mozilla/5.0 (X11; Linux x86_64) Example/1.0 (KHTML, like Gecko) Browser/1.0"
    path = _write(tmp_path / "agents.txt", f"# comment\r\n {agent}\r{agent}\nshort\n")
    assert [r.agent for r in agents_of_file(spark, path).collect()] == [agent, agent]
    with pytest.raises(ValueError):
        agents_of_file(spark, _write(tmp_path / "none.txt", "short\n"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        agents_of_file(spark, str(tmp_path / "missing.txt"))
