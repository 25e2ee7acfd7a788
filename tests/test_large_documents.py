"""Documents too large for one VARIANT keep all their rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchday.plans import providers
from matchday.sources import landing

# Documents made up for the tests.
TEXTS = {
    "object": ' {"response": [1, null, "a", {"k": [1, 2.50]}, [3]], "name": "n", "other": {"y": 1}}',
    "list": '[{"name": "x"}, null, 7] ',
    "repeated key": '{"response": [1], "response": [2, 3]}',
    "cut off": '{"response": [1, 2',
    "bad element": '{"response": [1, {"a": }]}',
    "single quotes": "{'response': [1]}",
    "second value": '{"response": [1]}, {"response": [2]}',
    "closed early": '{"response": [1]}], [2',
    "closed early, then more": '{"response": [1]}, 5],',
    "stray text": '{"response": [1]} x',
    "empty": "",
}


def _landed(spark, texts):
    rows = [(f"landing/api_football/{name}/teams.json", text) for name, text in texts.items()]
    return spark.createDataFrame(rows, "path string, content string").select(
        "path", F.current_timestamp().alias("modified_at"), F.length("content").cast("bigint").alias("size"), "content")


def test_parts_read_like_whole_documents(spark, monkeypatch):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    landed = _landed(spark, TEXTS)
    results = []
    for whole in (landing._one_value, lambda content: F.lit(None).cast("variant")):
        monkeypatch.setattr(landing, "_one_value", whole)
        monkeypatch.setattr(landing, "_FITS_ONE_VALUE", -1)
        docs = landing.parsed(landed)
        elements = docs.select("path", F.posexplode(F.coalesce(landing.elements("response"), landing.elements())).alias("i", "e"))
        results.append((
            sorted(landing.raw_payloads(landed).select("path", "parses", "top_level").collect()),
            sorted(elements.select("path", "i", F.to_json("e")).collect()),
            sorted(map(tuple, landing.nested_elements(landed).select("path", "position", F.coalesce("element_kind", F.lit("-"))).collect())),
            sorted(landing.rejected_documents(landed).collect())))
    assert results[0] == results[1]
    assert sum(row.parses for row in results[0][0]) == 3 and len(results[0][1]) == 10


def test_documents_of_one_file_are_parsed_by_several_tasks(spark):
    # Hashes in place of real content, as they don't compress.
    noise = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda k: F.sha2(F.concat_ws("-", "id", k), 256)))
    landed = spark.range(200, numPartitions=1).select(
        F.format_string("landing/schedule/%d/teams.json", "id").alias("path"), F.lit(None).cast("timestamp").alias("modified_at"),
        F.lit(1).alias("size"), F.concat(F.lit('["'), noise, F.lit('"]')).alias("content"))
    rows = landing.parsed(landed).select(F.spark_partition_id().alias("task"), F.col("doc").isNotNull().alias("read")).collect()
    assert len({row.task for row in rows}) > 1 and sum(row.read for row in rows) == 200


def test_document_beyond_the_limit_of_one_value(spark, scratch):
    """140 MB of teams in one document: the first, the last and their number are right."""
    count = 14_000
    team = F.lit('{"team": {"id": 7, "name": "Made-up Town"}, "venue": {"about": "' + 10_000 * "x" + '"}},')
    text = F.concat(F.lit('{"response": ['), F.repeat(team, F.lit(count - 1)),
                    F.lit('{"team": {"id": 8, "name": "Last Village"}}], "results": 2}'))
    path = str(scratch / "large_document")
    (spark.range(1).select(F.lit("landing/api_football/big/teams.json").alias("path"), F.current_timestamp().alias("modified_at"),
                           F.lit(1).cast("bigint").alias("size"), text.alias("content"))).write.parquet(path)
    landed = spark.read.parquet(path)
    assert landed.select(F.octet_length("content")).first()[0] > 128 * 1024 * 1024
    assert landing.raw_payloads(landed).select("parses", "top_level").first() == (True, "object")
    teams = providers.provider_a_teams(landed)
    rows = teams.groupBy("team_id").agg(F.count("*").alias("n"), F.min("position"), F.max("position")).orderBy("n").collect()
    assert [tuple(row)[1:] for row in rows] == [(1, count, count), (count - 1, 1, count - 1)]
