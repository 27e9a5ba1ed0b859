"""The corpus pipeline on made-up documents: each stage removes what it should, and nothing else."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import decontamination, near_duplicates, packing, personal_data, quality
from ledgerlens.llm.tokens import default_tokenizer, encoder

from .conftest import prose


def test_pipeline_keeps_clean_documents_once(spark, make_docs, odd_rows, scratch_dir):
    rnd = random.Random(12)
    item = prose(rnd, 40)
    good = {i: prose(rnd, 60) for i in range(100, 300)}
    poor = {i: prose(rnd, 60).replace(" ", "%%% ") for i in range(300, 400)}
    copies = {i: good[i - 400] for i in range(500, 520)}
    leaks = {i: f"{prose(rnd, 40)} {item} {prose(rnd, 40)}" for i in range(600, 605)}
    docs = make_docs([*(good | poor | copies | leaks).items(), *odd_rows])
    # Columns that stages could use themselves come through unchanged.
    docs = docs.withColumns({"leaks": F.col("doc_id") * 2, "__key": F.lit("own"), "doc_key": F.lit(1), "root": F.lit(None).cast("int")})
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i in good), 0) for i in good | poor], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), scratch_dir).columns == docs.columns
        some = stage(spark, docs, scratch_dir)
        assert some.where("doc_id is not null and not leaks <=> doc_id * 2 or __key != 'own' or doc_key != 1 or root is not null").isEmpty()

    pieces = corpus_pipeline.run(spark, scratch_dir).toPandas()
    packed = set(pieces["doc_id"].dropna().astype(int))
    assert set(good) <= packed
    assert not packed & (set(copies) | set(leaks))
    assert len(packed & set(poor)) <= 5
    encode = encoder(default_tokenizer()).encode
    for doc_id in list(good)[:20]:
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        assert b"".join(own["token_ids"])[:-4] == encode(good[doc_id])


@pytest.mark.parametrize("stage", [
    lambda docs, labels, items: quality.keep_good(docs, labels),
    lambda docs, labels, items: near_duplicates.drop_near_duplicates(docs),
    lambda docs, labels, items: decontamination.drop_contaminated(docs, items),
    lambda docs, labels, items: personal_data.redact_documents(docs),
    lambda docs, labels, items: packing.pack_documents(docs, default_tokenizer()),
], ids=["quality", "near duplicates", "benchmark", "personal data", "packing"])
def test_stages_hand_texts_over_in_small_batches(spark, make_docs, stage):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    items = spark.createDataFrame([(1, "made up words of an item")], "item_id bigint, text string")
    stage(make_docs([(1, "some made up text"), (2, "another one")]), labels, items)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 2000).alias("text"))
    size = F.arrow_udf(lambda batch: pa.array([batch.nbytes] * len(batch)), "bigint")("text")
    assert texts.select(size.alias("size")).agg(F.max("size")).first()[0] < 3 * 1024 ** 2
