import hashlib

import pytest

import corpus_pipeline
from scoutline.llm.common import BATCH_BYTES_SETTING
from scoutline.llm.pii import KEY_SETTING
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text
from tests.support import collect_by_key

BENCHMARK_ITEM = generate_text(900, 30)


@pytest.fixture
def data_dir(spark, tmp_path, set_conf):
    set_conf(KEY_SETTING, "a key made up for the test")
    labels = [
        (doc_id, 1, int(doc_id >= 100)) for doc_id in [*range(60), *range(100, 112)]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_chains_stages_and_resumes_after_interruption(
    spark, data_dir, stop_at_write, leftovers
):
    # The insults and the email address are synthetic test data.
    clean = {doc_id: generate_text(doc_id) for doc_id in range(80)}
    toxic = {
        doc_id: f"{generate_text(doc_id)} stupid idiot" for doc_id in range(100, 120)
    }
    duplicates = {200: clean[1], 201: clean[2].upper()}
    contaminated = {300: f"{generate_text(300)} {BENCHMARK_ITEM}"}
    with_pii = {400: f"{generate_text(400)} jo@example.com"}
    documents = make_documents(
        spark, (clean | toxic | duplicates | contaminated | with_pii).items()
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")

    spark.conf.unset(BATCH_BYTES_SETTING)
    written_paths = stop_at_write("/work/decontamination")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/work")
    tokens = collect_by_key(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/work"), "doc_id"
    )

    assert not leftovers() and spark.conf.get(BATCH_BYTES_SETTING, None) is None
    assert [
        written_paths.count(f"{data_dir}/work/{name}")
        for name, _ in corpus_pipeline.STAGES
    ] == [1] * 5
    outputs = [
        spark.read.parquet(f"{data_dir}/work/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.dtypes == documents.dtypes for output in outputs)
    non_toxic, deduplicated, decontaminated, masked = (
        dict(df.select("doc_id", "text").collect()) for df in outputs
    )
    assert non_toxic == clean | duplicates | contaminated | with_pii
    assert deduplicated == clean | contaminated | with_pii
    assert decontaminated == clean | with_pii
    assert masked | with_pii == decontaminated and "jo@example.com" not in masked[400]
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in masked.items()
    }
    assert {doc_id: row["decoded_sha256"] for doc_id, row in tokens.items()} == digests


def test_edge_case_rows(spark, data_dir):
    make_edge_case_documents(spark).write.parquet(f"{data_dir}/documents.parquet")
    tokens = corpus_pipeline.run(spark, data_dir, f"{data_dir}/work")
    assert [row.doc_id for row in tokens.orderBy("doc_id").collect()] == [
        None,
        1,
        4,
        5,
        5,
        8,
        9,
        10,
    ]
    assert (
        spark.read.parquet(f"{data_dir}/work/personal_data").columns
        == make_edge_case_documents(spark).columns
    )


def test_empty_corpus(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_persisting_output_requires_pii_key(spark, data_dir):
    spark.conf.unset(KEY_SETTING)
    with pytest.raises(ValueError, match=KEY_SETTING):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/work")
