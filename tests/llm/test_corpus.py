"""The corpus pipeline and the reports over landed tables."""

import random
from functools import partial

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from campaignkit.llm import decontamination, licenses, mixing, nearest, pseudonyms, quality, secret_scan, simhash, token_lengths, toxicity
from tests.llm.rows import documents, odd_texts, sentence


def write_tables(spark, folder, docs):
    rng = random.Random(1)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(rng, 20)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("rows", [None, 0])
def test_every_stage_bears_odd_and_empty_tables(spark, scratch, rows):
    docs = documents(spark, odd_texts())
    write_tables(spark, scratch, docs if rows is None else docs.limit(rows))
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == docs.columns
    assert (out.count() > 0) == (rows is None)


@pytest.mark.parametrize(
    "report",
    [partial(pseudonyms.pseudonyms_report, key="made-up key"), licenses.licenses_report, secret_scan.secrets_report, decontamination.contamination_report, quality.quality_report, simhash.near_duplicates_report, toxicity.toxicity_report],
)
def test_reports_have_a_row_for_every_document(spark, odd, report):
    docs = spark.read.parquet(f"{odd}/documents.parquet").count()
    assert report(spark, odd).count() == docs


def test_other_reports_run_on_odd_rows(spark, odd):
    assert token_lengths.token_lengths_report(spark, odd).agg(F.sum("documents")).first()[0] == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert nearest.nearest_vectors_report(spark, odd).where("rank = 1").count() > 0
    assert mixing.mixture_report(spark, odd).where("copies < 1 or copies > 5").count() == 0


def test_toxicity_on_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_report(spark, sf01).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)
