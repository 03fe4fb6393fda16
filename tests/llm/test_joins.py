import pyarrow as pa
from pyspark.sql.functions import col, lit, nullif

from spillgate.llm import batches, joins
from spillgate.llm.scratch import Workspace
from spillgate.sinks.folders import Folder
from tests.support import collect_tuples


def test_bloom_join_matches_plain_join_even_with_saturated_filter(spark, monkeypatch):
    df = spark.range(2000).select(nullif("id", lit(7)).alias("key"))
    notes_df = spark.range(0, 4000, 9).select(
        col("id").alias("key"), lit("note").alias("note")
    )
    for bits, how in [(joins.FILTER_BITS, "left"), (8, "left"), (8, "inner")]:
        monkeypatch.setattr(joins, "FILTER_BITS", bits)
        assert collect_tuples(
            joins.bloom_join(df, notes_df, "key", how)
        ) == collect_tuples(df.join(notes_df, "key", how))


def test_workspace_deletes_tables_on_exit(spark):
    with Workspace() as workspace:
        files = workspace.store(spark.range(3)).inputFiles()
    assert files and not any(Folder(spark, file).exists() for file in files)


def test_string_hash_depends_on_every_byte_and_length():
    words = {
        "a" * left + middle + "a" * right
        for left in range(20)
        for right in range(20)
        for middle in ("", "b", "\x00")
    }
    hashes = batches.hash_strings(
        pa.array(["skipped", *words, *words]).slice(1)
    ).tolist()
    assert (
        len(set(hashes)) == len(words) and hashes[: len(words)] == hashes[len(words) :]
    )
