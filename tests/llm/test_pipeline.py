"""Pipeline tests on a synthetic corpus with known cases for each stage. The toxic term and password are fake."""

import pytest

import corpus_pipeline
from tests.helpers import create_df, collect_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 20)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 100) for doc_id in range(120)} | {
    120: None,
    121: "",
    122: generate_text(122, 100_000),
}
TOXIC_DOCS = {
    doc_id: f"blergh {generate_text(doc_id, 100)} blergh blergh"
    for doc_id in range(200, 220)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[2].upper(),
    302: f"{CLEAN_DOCS[3]} and more",
}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 80)} {BENCHMARK_ITEM}"}
DOCS_WITH_SECRETS = {500: f"{generate_text(500, 80)} password=made-up-value"}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (4, CLEAN_DOCS[4]),
        (None, generate_text("nameless", 50)),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_or_modifies_only_its_target_documents(
    spark, corpus_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    affected_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_texts = dict(collect_rows(docs_df, "doc_id", "text"))
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        affected_ids_by_stage.append(
            {
                doc_id
                for doc_id, _ in input_texts.items()
                - set(collect_rows(docs_df, "doc_id", "text"))
            }
        )
    assert affected_ids_by_stage == [
        set(TOXIC_DOCS),
        set(DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
        set(DOCS_WITH_SECRETS),
    ]
    assert docs_df.count() == len(CLEAN_DOCS) + 2
    redacted = f"{generate_text(500, 80)} [REDACTED]"
    assert collect_rows(docs_df.filter("doc_id = 500"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]


def test_end_to_end_run_mixes_retained_documents(spark, corpus_dir):
    mix_rows = collect_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "copy")
    assert {doc_id for doc_id, _ in mix_rows} <= {
        *CLEAN_DOCS,
        *DOCS_WITH_SECRETS,
        None,
    } - {120, 121}
    assert len(set(mix_rows)) == len(mix_rows) and {copy for _, copy in mix_rows} == {
        1,
        2,
        3,
    }


def test_each_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, create_df(spark, DOCUMENTS_SCHEMA, []), corpus_dir).count()
            == 0
        )
